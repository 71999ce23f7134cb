-- The services and their history sizes after a status refresh from the log.
-- uses: current_statuses
SELECT s.id AS service_id, coalesce(c.status, s.status) AS status, c.observed_at AS date_created,
       (SELECT count(*) FROM status_history h WHERE h.service_id = s.id) + (c.status IS NOT NULL)::BIGINT
           AS history_rows
FROM services s LEFT JOIN current_statuses c ON c.service_id = s.id
