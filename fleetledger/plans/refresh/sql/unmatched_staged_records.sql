-- Update keys of staged records that no service has.
SELECT job, application_id, service_name, service_type_id, count(*) AS records, max(run_stamp) AS last_run_stamp
FROM (
    SELECT 'status' AS job, * FROM staged_statuses UNION ALL BY NAME SELECT 'languages' AS job, * FROM staged_languages
) r
WHERE NOT EXISTS (
    SELECT 1 FROM services s
    WHERE s.application = r.application_id AND s.service_name = r.service_name AND s.service_type = r.service_type_id
)
GROUP BY ALL
