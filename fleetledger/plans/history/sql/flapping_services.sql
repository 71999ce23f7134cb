-- Deployments with four or more flips within six hours.
-- uses: observations
WITH flipped AS (
    SELECT * FROM observations WHERE health IN ('healthy', 'degraded')
    QUALIFY health <> lag(health) OVER (PARTITION BY service_id, environment ORDER BY observed_at)
), counted AS (
    SELECT f.service_id, f.environment, f.observed_at, count(*) AS recent
    FROM flipped f JOIN flipped g ON g.service_id = f.service_id AND g.environment = f.environment
        AND g.observed_at <= f.observed_at AND g.observed_at > f.observed_at - INTERVAL 6 HOUR
    GROUP BY ALL
)
SELECT service_id, environment, count(*) AS flips, max(recent) AS peak_flips,
       first(observed_at ORDER BY recent DESC, observed_at) AS peak_at
FROM counted
GROUP BY ALL
HAVING max(recent) >= 4
