-- Deployment names with more than one catalog service.
-- uses: service_catalog
SELECT service_type || '-' || service_name AS target, count(*) AS services,
       count(DISTINCT application_id) AS applications, count(DISTINCT (service_type, service_name)) AS spellings,
       min(service_id) AS first_service_id
FROM service_catalog
GROUP BY target
HAVING count(*) > 1
