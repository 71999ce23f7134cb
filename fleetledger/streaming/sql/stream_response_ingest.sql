-- Each health response once, parsed.
-- uses: health_answers
SELECT response_id, run_at, service_type, service_name, environment, cluster, status_code, fetched_at,
       health FROM health_answers
