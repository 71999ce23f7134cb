-- The catalog by application and service name.
-- uses: catalog_positions
SELECT service_id, by_name AS row_pos, application, service_name, service_type FROM catalog_positions
