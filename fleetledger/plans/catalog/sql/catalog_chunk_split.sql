-- The catalog in three contiguous chunks, the last taking the remainder.
-- uses: catalog_positions
SELECT service_id, application, service_name, by_id AS row_pos,
       CASE WHEN by_id < total // 3 THEN 0 WHEN by_id < 2 * (total // 3) THEN 1 ELSE 2 END AS chunk_id
FROM catalog_positions
