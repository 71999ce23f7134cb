-- Lengths of incidents per application and environment.
-- uses: degraded_incidents
SELECT s.application AS application_id, environment, count(*) AS incidents,
       count(*) FILTER (ended_at IS NULL) AS open_incidents,
       avg(duration_seconds) AS mean_seconds, quantile_cont(duration_seconds, 0.5) AS median_seconds,
       quantile_cont(duration_seconds, 0.9) AS p90_seconds
FROM degraded_incidents JOIN services s ON s.id = service_id
WHERE s.application IS NOT NULL
GROUP BY ALL
