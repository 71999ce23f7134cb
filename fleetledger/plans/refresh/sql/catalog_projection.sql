-- The catalog without service ids.
-- uses: service_catalog
SELECT * EXCLUDE (service_id) FROM service_catalog
