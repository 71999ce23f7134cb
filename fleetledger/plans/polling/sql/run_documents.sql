-- Each deployment's last successful answer of each run, if it is sound.
-- uses: health_answers
SELECT * FROM health_answers WHERE status_code = 200
QUALIFY problem IS NULL AND row_number() OVER (
    PARTITION BY run_at, service_type, service_name, environment, cluster ORDER BY fetched_at DESC, response_id DESC
) = 1
