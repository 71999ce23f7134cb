-- Catalog services whose last language response is missing or unusable.
-- uses: service_catalog, language_answers
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY application, service_type, service_name ORDER BY fetched_at DESC,
               response_id DESC) AS age
    FROM language_answers
), repositories AS (
    SELECT application, service_type, service_name,
           arg_min(CASE WHEN status_code IS DISTINCT FROM 200 THEN 'failed' WHEN problem IS NULL THEN 'empty'
               ELSE 'malformed' END, age) AS reason,
           max(fetched_at) FILTER (languages IS NOT NULL) AS last_usable_at,
           coalesce(min(age - 1) FILTER (languages IS NOT NULL), count(*)) AS misses
    FROM numbered
    GROUP BY ALL
)
SELECT service_id, coalesce(reason, 'never_asked') AS reason, last_usable_at, coalesce(misses, 0) AS misses,
       service_id IN (SELECT id FROM services WHERE languages IS NOT NULL) AS has_stored
FROM service_catalog LEFT JOIN repositories USING (application, service_type, service_name)
WHERE repositories.misses IS DISTINCT FROM 0
