-- Services, applications and types, matched or not.
-- uses: full_join_applications
SELECT j.application, j.application_id, j.service_id, j.service_name, t.service_type,
       coalesce(s.service_type, t.id) AS service_type_id
FROM full_join_applications j LEFT JOIN services s ON s.id = j.service_id FULL JOIN service_types t
    ON t.id = s.service_type
