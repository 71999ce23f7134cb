-- What each of three workers gets from the catalog in name order.
-- uses: catalog_positions
SELECT CASE WHEN by_name < total // 3 THEN 0 WHEN by_name < 2 * (total // 3) THEN 1 ELSE 2 END AS chunk_id,
       min(by_name) AS first_pos, count(*) AS services, min(application) AS first_application,
       max(application) AS last_application
FROM catalog_positions
GROUP BY chunk_id
