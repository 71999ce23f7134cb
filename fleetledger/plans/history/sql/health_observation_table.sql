-- Observations with their day and their service's labels.
-- uses: observations
SELECT service_id, environment, observed_at, health, observed_at::DATE AS day, history_id, a.application, t.service_type
FROM observations o
LEFT JOIN services s ON s.id = o.service_id
LEFT JOIN applications a ON a.id = s.application
LEFT JOIN service_types t ON t.id = s.service_type
