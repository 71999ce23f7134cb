-- The current status of every polled type and name.
-- uses: listed_environments, latest_health_answers
WITH targets AS (
    SELECT DISTINCT service_type, service_name FROM latest_health_answers JOIN listed_environments USING (environment)
)
SELECT service_type, service_name,
       lower('{' || string_agg(to_json(environment) || ':"' || coalesce(health, 'unknown') || '"', ',' ORDER BY place)
           || '}') AS status,
       max(fetched_at) AS fetched_at
FROM (SELECT * FROM targets, listed_environments)
LEFT JOIN latest_health_answers USING (service_type, service_name, environment)
GROUP BY ALL
