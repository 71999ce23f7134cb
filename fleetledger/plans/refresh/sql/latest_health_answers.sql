-- The latest response for each type, name and environment in the default cluster.
-- uses: health_answers
SELECT * FROM health_answers WHERE cluster = 'drc'
QUALIFY row_number() OVER (PARTITION BY service_type, service_name, environment ORDER BY fetched_at DESC,
    response_id DESC) = 1
