-- A hundred rows from the middle of the catalog on.
-- uses: catalog_positions
SELECT by_id AS row_pos, service_id, application, service_name, service_type
FROM catalog_positions
WHERE by_id >= total // 2 AND by_id < total // 2 + 100
