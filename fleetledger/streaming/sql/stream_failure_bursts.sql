-- Transient failures of one type and name that are at most 15 minutes apart.
WITH failed AS (
    SELECT *, coalesce(fetched_at > lag(fetched_at) OVER target + INTERVAL 15 MINUTE, true) AS starts
    FROM (SELECT DISTINCT * FROM health_responses)
    WHERE status_code IS NULL OR status_code = 429 OR status_code BETWEEN 500 AND 599
    WINDOW target AS (PARTITION BY service_type, service_name ORDER BY fetched_at, response_id)
)
SELECT service_type, service_name, first_at, max(fetched_at) AS last_at, count(*) AS failures,
       count(DISTINCT environment) AS environments
FROM (SELECT *, max(fetched_at) FILTER (starts) OVER (PARTITION BY service_type, service_name ORDER BY fetched_at)
    AS first_at FROM failed)
GROUP BY ALL
HAVING count(*) > 1
