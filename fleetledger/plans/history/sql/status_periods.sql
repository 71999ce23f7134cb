-- Runs of equal health.
-- uses: observations
SELECT service_id, environment, min(observed_at) AS valid_from, lead(min(observed_at)) OVER series AS valid_to,
       max(observed_at) AS last_seen, health, lag(health) OVER series AS previous_health, count(*) AS observations
FROM (
    SELECT *, row_number() OVER (PARTITION BY service_id, environment ORDER BY observed_at)
            - row_number() OVER (PARTITION BY service_id, environment, health ORDER BY observed_at) AS island
    FROM observations
)
GROUP BY service_id, environment, health, island
WINDOW series AS (PARTITION BY service_id, environment ORDER BY min(observed_at))
