-- What each refresh job does to the tables.
-- uses: service_catalog, latest_language_answers, answered_grid, current_statuses
SELECT 'languages' AS job, count(*) AS catalog_rows,
       count(DISTINCT (a.application, a.service_type, a.service_name)) AS requests,
       count(DISTINCT (a.application, a.service_type, a.service_name)) FILTER (status_code IS DISTINCT FROM 200)
           AS failed_requests,
       count(a.languages) AS records,
       count(a.languages) FILTER (a.languages IS DISTINCT FROM s.languages) AS changed_services,
       0::BIGINT AS history_rows_added
FROM latest_language_answers a JOIN services s ON s.id = a.service_id
UNION ALL
SELECT 'status', count(DISTINCT service_id),
       count(DISTINCT (service_type, service_name, environment)),
       count(DISTINCT (service_type, service_name, environment)) FILTER (status_code IS DISTINCT FROM 200),
       count(DISTINCT service_id),
       (SELECT count(*) FROM current_statuses c JOIN services s ON s.id = c.service_id
       WHERE c.status IS DISTINCT FROM s.status),
       count(DISTINCT service_id)
FROM answered_grid
