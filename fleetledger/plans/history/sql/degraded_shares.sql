-- The degraded part of each deployment's healthy and degraded observations.
-- uses: observations
SELECT service_id, environment, count(*) AS seen, count(*) FILTER (health = 'degraded') AS bad,
       bad / seen AS share_degraded
FROM observations
WHERE health IN ('healthy', 'degraded')
GROUP BY service_id, environment
