-- The distinct responses of both logs, each with the parts of its request.
SELECT DISTINCT 'languages' AS source, response_id, run_at, [application, service_name, service_type] AS parts,
       status_code, error, fetched_at
FROM language_responses
UNION ALL
SELECT DISTINCT 'health', response_id, run_at, [service_name, service_type, environment, cluster], status_code, error,
       fetched_at
FROM health_responses
