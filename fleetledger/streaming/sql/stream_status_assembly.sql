-- Each run's status per type and name once all answers have arrived.
-- uses: listed_environments, health_answers
WITH finals AS (
    SELECT * FROM health_answers WHERE cluster = 'drc' AND environment IN (SELECT environment FROM environments)
    QUALIFY row_number() OVER (
        PARTITION BY run_at, service_type, service_name, environment ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)
SELECT run_at, service_type, service_name,
       lower('{' || string_agg(to_json(environment) || ':"' || coalesce(health, 'unknown') || '"', ',' ORDER BY place)
           || '}') AS status,
       max(fetched_at) AS date_created, bool_and(response_id IS NOT NULL) AS complete
FROM (SELECT * FROM (SELECT DISTINCT run_at, service_type, service_name FROM finals), listed_environments)
LEFT JOIN finals USING (run_at, service_type, service_name, environment)
GROUP BY ALL
