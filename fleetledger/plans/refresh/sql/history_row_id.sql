-- Record ids of the last logged run.
-- uses: current_statuses
SELECT run_at, service_id, record_id AS id FROM current_statuses
