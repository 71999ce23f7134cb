-- Services that have a name and both labels.
SELECT a.application, a.id AS application_id, s.id AS service_id, s.service_name, t.service_type,
       t.id AS service_type_id
FROM services s
JOIN applications a ON a.id = s.application AND a.application IS NOT NULL
JOIN service_types t ON t.id = s.service_type AND t.service_type IS NOT NULL
WHERE s.service_name IS NOT NULL
