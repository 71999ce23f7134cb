-- The services and their history sizes once all status records have arrived.
-- uses: winning_statuses, status_history_append
SELECT s.id AS service_id, coalesce(w.status, s.status) AS status, w.run_stamp,
       (SELECT count(*) FROM status_history_append h WHERE h.service_id = s.id) AS history_rows
FROM services s LEFT JOIN winning_statuses w ON w.service_id = s.id
