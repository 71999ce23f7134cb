-- Positions by application and service id.
-- uses: catalog_positions
SELECT * EXCLUDE (by_name, by_id, total), by_id AS row_pos FROM catalog_positions
