-- The last answer's time per run, type and name, and its text.
SELECT *, replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS date_created
FROM (SELECT run_at, service_type, service_name, max(fetched_at) AS fetched_at FROM health_responses GROUP BY ALL)
