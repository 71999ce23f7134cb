-- Staging incidents in the six hours before each production incident.
-- uses: incidents
SELECT p.service_id, p.started_at, count(w.started_at) AS warnings, max(w.started_at) AS warned_at,
       (epoch_us(p.started_at) - epoch_us(warned_at)) / 1e6 AS lead_seconds
FROM incidents p
LEFT JOIN incidents w ON w.service_id = p.service_id AND w.environment = 'staging'
    AND w.started_at < p.started_at AND w.started_at >= p.started_at - INTERVAL 6 HOUR
WHERE p.environment = 'prod'
GROUP BY p.service_id, p.started_at
