-- Cells whose stored health differs from the current one.
-- uses: answered_grid, status_entries
SELECT g.service_id, g.environment, g.application, e.health AS old_health, g.health AS new_health
FROM answered_grid g
JOIN services s ON s.id = g.service_id
LEFT JOIN status_entries e ON e.status = s.status AND e.environment = lower(g.environment)
WHERE e.health IS DISTINCT FROM g.health
