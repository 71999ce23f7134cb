-- Each catalog service in each environment, with its latest response if there is one.
-- uses: service_catalog, listed_environments, latest_health_answers
SELECT grid.*, response_id, status_code, fetched_at, reported, coalesce(health, 'unknown') AS health
FROM (SELECT * FROM service_catalog, listed_environments) grid
LEFT JOIN latest_health_answers USING (service_type, service_name, environment)
