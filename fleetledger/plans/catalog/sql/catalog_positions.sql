-- The catalog with its size and each row's position in both export orders.
-- uses: service_catalog
SELECT *,
       row_number() OVER (ORDER BY application, service_name, service_id) - 1 AS by_name,
       row_number() OVER (ORDER BY application, service_id) - 1 AS by_id,
       count(*) OVER () AS total
FROM service_catalog
