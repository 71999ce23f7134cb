-- The status record of every catalog service in every logged run.
-- uses: service_catalog, listed_environments, health_answers
WITH finals AS (
    SELECT * FROM health_answers WHERE cluster = 'drc'
    QUALIFY row_number() OVER (
        PARTITION BY run_at, service_type, service_name, environment ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)
SELECT run_at, regexp_replace(md5(run_at || '/' || service_id), '(.{8})(.{4}).(.{3}).(.{3})(.{12})',
           '\1-\2-3\3-8\4-\5') AS id,
       application_id, service_id, service_name, service_type, service_type_id,
       lower('{' || string_agg(to_json(environment) || ':"' || coalesce(health, 'unknown') || '"', ',' ORDER BY place)
           || '}') AS status,
       replace(strftime(coalesce(max(fetched_at), run_at), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS date_created
FROM (SELECT * FROM service_catalog, listed_environments, (SELECT DISTINCT run_at FROM health_responses))
LEFT JOIN finals USING (run_at, service_type, service_name, environment)
GROUP BY run_at, application_id, service_id, service_name, service_type, service_type_id
