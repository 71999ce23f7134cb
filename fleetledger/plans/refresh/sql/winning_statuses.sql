-- The staged status record that counts for each service it matches.
SELECT s.id AS service_id, r.id AS record_id, r.status, r.run_stamp
FROM services s
JOIN staged_statuses r ON r.application_id = s.application AND r.service_name = s.service_name
    AND r.service_type_id = s.service_type
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY r.run_stamp DESC, r.service_id DESC, r.id DESC) = 1
