-- The number of services, and of those in the catalog.
-- uses: service_catalog
SELECT (SELECT count(*) FROM services) AS services, count(*) AS extracted_rows FROM service_catalog
