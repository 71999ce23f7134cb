-- Catalog services with their stored texts.
-- uses: service_catalog
SELECT c.service_id, c.application, c.service_type, c.service_name, s.languages, s.status
FROM service_catalog c JOIN services s ON s.id = c.service_id
