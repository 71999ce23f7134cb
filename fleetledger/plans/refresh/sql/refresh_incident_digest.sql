-- The incidents of the history with a refresh's rows added, beside those of the history as it was.
-- uses: observations, incidents, current_statuses, deployment_status_refresh
WITH added AS (
    SELECT service_id, member.key AS environment, observed_at, arg_max(member.value ->> '$', member.id) AS health
    FROM current_statuses, json_each(status) member
    GROUP BY ALL
), together AS (
    SELECT * FROM added
    UNION ALL
    SELECT service_id, environment, observed_at, health
    FROM observations ANTI JOIN current_statuses USING (service_id, observed_at)
), afterwards AS (
    SELECT service_id, environment, min(observed_at) AS started_at, ended_at, count(*) AS degraded_observations
    FROM (
        SELECT *, min(observed_at) FILTER (health = 'healthy') OVER (
            PARTITION BY service_id, environment ORDER BY observed_at DESC
        ) AS ended_at
        FROM together
    )
    WHERE health = 'degraded'
    GROUP BY service_id, environment, ended_at
)
SELECT service_id, environment, started_at,
       CASE WHEN a.ended_at IS NOT NULL THEN 'closed' WHEN b.times IS NULL THEN 'opened' ELSE 'ongoing' END AS change,
       a.ended_at, degraded_observations, status
FROM afterwards a
LEFT JOIN incidents b USING (service_id, environment, started_at)
LEFT JOIN deployment_status_refresh USING (service_id)
WHERE a.ended_at IS NULL OR (b.times IS NOT NULL AND b.ended_at IS NULL)
