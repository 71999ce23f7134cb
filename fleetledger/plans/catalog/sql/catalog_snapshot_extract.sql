-- The catalog with the stamp of a preview.
-- uses: service_catalog
SELECT *, '20240303040506' AS run_stamp, count(*) OVER () AS extracted_rows FROM service_catalog
