-- The history with the records of the last logged run.
-- uses: current_statuses
SELECT *, NULL::VARCHAR AS run_stamp FROM status_history
UNION ALL
SELECT record_id, service_id, status, observed_at, strftime(run_at, '%Y%m%d%H%M%S')
FROM current_statuses
WHERE record_id NOT IN (SELECT id FROM status_history)
