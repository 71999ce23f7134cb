-- Why each service is or is not in the catalog, and the applications and types that nothing refers to.
SELECT 'service' AS entity, s.id AS entity_id, s.service_name, a.application, t.service_type,
       CASE WHEN s.service_name IS NULL THEN 'no_name'
            WHEN s.application IS NULL THEN 'no_application'
            WHEN a.id IS NULL THEN 'dangling_application'
            WHEN a.application IS NULL THEN 'unnamed_application'
            WHEN s.service_type IS NULL THEN 'no_type'
            WHEN t.id IS NULL THEN 'dangling_type'
            WHEN t.service_type IS NULL THEN 'unnamed_type'
            ELSE 'ok' END AS finding
FROM services s
LEFT JOIN applications a ON a.id = s.application
LEFT JOIN service_types t ON t.id = s.service_type
UNION ALL
SELECT 'application', id, NULL, application, NULL, 'unused'
FROM applications a WHERE NOT EXISTS (SELECT 1 FROM services s WHERE s.application = a.id)
UNION ALL
SELECT 'service_type', id, NULL, NULL, service_type, 'unused'
FROM service_types t WHERE NOT EXISTS (SELECT 1 FROM services s WHERE s.service_type = t.id)
