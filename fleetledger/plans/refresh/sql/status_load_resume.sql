-- What becomes of each staged run's records.
-- uses: dated_records
SELECT run_stamp, count(*) AS records, count(DISTINCT chunk_id) AS chunks,
       count(*) FILTER (loaded) AS already_loaded,
       count(*) FILTER (NOT loaded AND created_at IS NULL) AS rejected,
       count(*) FILTER (NOT loaded AND created_at IS NOT NULL) AS appended,
       (SELECT count(DISTINCT s.id) FROM services s JOIN staged_statuses m
            ON m.application_id = s.application AND m.service_name = s.service_name
                AND m.service_type_id = s.service_type
        WHERE m.run_stamp = r.run_stamp) AS services_matched
FROM (SELECT *, id IN (SELECT id FROM status_history) AS loaded FROM dated_records) r
GROUP BY run_stamp
