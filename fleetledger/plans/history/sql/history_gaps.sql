-- More than two hours between a service's rows, or after its last.
SELECT service_id, gap_start, coalesce(next_at, last_at) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       next_at IS NULL AS ongoing, service_id IN (SELECT id FROM services) AS known_service
FROM (
    SELECT service_id, date_created AS gap_start, max(date_created) OVER () AS last_at,
           lead(date_created) OVER (PARTITION BY service_id ORDER BY date_created) AS next_at
    FROM (SELECT DISTINCT service_id, date_created FROM status_history)
)
WHERE service_id IS NOT NULL AND gap_end > gap_start + INTERVAL 2 HOUR
