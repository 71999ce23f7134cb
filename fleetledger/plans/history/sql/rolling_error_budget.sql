-- Degraded production observations against a budget of one percent, per hour and over 24 hours.
-- uses: observations
SELECT application_id, hour_start, (sum(seen) OVER day)::BIGINT AS observations_24h,
       (sum(bad) OVER day)::BIGINT AS degraded_24h,
       bad / seen / 0.01 AS burn_1h, degraded_24h / observations_24h / 0.01 AS burn_24h
FROM (
    SELECT s.application AS application_id, date_trunc('hour', observed_at) AS hour_start,
           count(*) AS seen, count(*) FILTER (health = 'degraded') AS bad
    FROM observations JOIN services s ON s.id = service_id
    WHERE environment = 'prod' AND health IN ('healthy', 'degraded') AND s.application IS NOT NULL
    GROUP BY ALL
)
WINDOW day AS (PARTITION BY application_id ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
