-- Each observation joined to the latest rollout of the two hours before it.
-- uses: json_documents, json_members, status_entries
WITH changes AS (
    SELECT DISTINCT service_type, service_name, lower(environment) AS environment, rolled_out_at, rollout_id
    FROM rollouts
), seen AS (
    SELECT t.service_type, s.service_name, e.environment, h.id, h.date_created,
           e.health = 'degraded' AND lag(e.health) OVER (
               PARTITION BY t.service_type, s.service_name, e.environment ORDER BY h.date_created, h.id
           ) = 'healthy' AS broke
    FROM status_history h
    JOIN status_entries e ON e.status = h.status
    JOIN services s ON s.id = h.service_id
    JOIN service_types t ON t.id = s.service_type
    WHERE e.health IN ('healthy', 'degraded')
      AND h.status IN (SELECT text FROM json_documents WHERE kind = 'OBJECT')
      AND h.status NOT IN (SELECT text FROM json_members WHERE NOT is_string)
), attributed AS (
    SELECT rollout_id, broke
    FROM seen JOIN changes USING (service_type, service_name, environment)
    WHERE rolled_out_at < date_created AND date_created <= rolled_out_at + INTERVAL 2 HOUR
    QUALIFY row_number() OVER (PARTITION BY id, environment ORDER BY rolled_out_at DESC, rollout_id DESC) = 1
)
SELECT service_type, service_name, environment, count(*) AS rollouts, count(broke) AS observed,
       count(*) FILTER (broke) AS failed, failed / nullif(observed, 0) AS failure_rate
FROM changes
LEFT JOIN (SELECT rollout_id, bool_or(broke IS TRUE) AS broke FROM attributed GROUP BY ALL) USING (rollout_id)
GROUP BY service_type, service_name, environment
