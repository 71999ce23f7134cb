-- Requests whose final attempt in a run failed transiently.
SELECT run_at, service_type, service_name, environment, cluster,
       count(*) OVER request AS attempts,
       count(*) FILTER (status_code = 200) OVER request AS successes,
       status_code, fetched_at + INTERVAL 5 MINUTE AS retry_at
FROM (SELECT DISTINCT * FROM health_responses)
WINDOW request AS (PARTITION BY run_at, service_type, service_name, environment, cluster)
QUALIFY row_number() OVER (request ORDER BY fetched_at DESC, response_id DESC) = 1
    AND (status_code IS NULL OR status_code = 429 OR status_code BETWEEN 500 AND 599)
