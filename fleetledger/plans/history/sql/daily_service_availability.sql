-- Time held in each health per day. An observation holds until the next, at most two hours.
-- uses: observations
WITH spans AS (
    SELECT *, least(observed_at + INTERVAL 2 HOUR,
                    lead(observed_at) OVER (PARTITION BY service_id, environment ORDER BY observed_at)) AS until
    FROM observations
), pieces AS (
    SELECT *, (epoch_us(least(until, day + INTERVAL 1 DAY)) - epoch_us(greatest(observed_at, day::TIMESTAMP))) / 1e6
               AS held
    FROM (SELECT *, unnest([observed_at::DATE, observed_at::DATE + 1]) AS day FROM spans)
)
SELECT service_id, environment, day,
       coalesce(sum(held) FILTER (health = 'healthy'), 0) AS healthy_seconds,
       coalesce(sum(held) FILTER (health = 'degraded'), 0) AS degraded_seconds,
       coalesce(sum(held) FILTER (health NOT IN ('healthy', 'degraded')), 0) AS unknown_seconds,
       healthy_seconds / nullif(healthy_seconds + degraded_seconds, 0) AS availability
FROM pieces
WHERE held > 0
GROUP BY service_id, environment, day
