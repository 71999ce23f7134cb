-- Positions by application and service name.
-- uses: catalog_positions
SELECT * EXCLUDE (by_name, by_id, total), by_name AS row_pos FROM catalog_positions
