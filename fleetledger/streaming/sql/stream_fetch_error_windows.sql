-- Failures in ten-minute windows that start every five minutes.
SELECT window_start, cluster, count(*) AS responses,
       count(*) FILTER (status_code IS NULL OR status_code = 429 OR status_code BETWEEN 500 AND 599) AS transient,
       count(*) FILTER (status_code = 401) AS unauthorized, (transient + unauthorized) / responses AS error_rate
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, fetched_at) - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE])
               AS window_start
    FROM (SELECT DISTINCT * FROM health_responses)
)
GROUP BY window_start, cluster
