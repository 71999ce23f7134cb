-- Each service's latest status from the history and the staged records. At equal times the history's row stays.
-- uses: dated_records
SELECT service_id, id AS record_id, status, date_created,
       CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER (PARTITION BY service_id) THEN 'updated'
           ELSE 'inserted' END AS action
FROM (
    SELECT service_id, id, status, date_created, true AS stored FROM status_history WHERE service_id IS NOT NULL
    UNION ALL
    SELECT service_id, id, status, created_at, false FROM dated_records WHERE created_at IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY date_created DESC, stored DESC, id DESC) = 1
