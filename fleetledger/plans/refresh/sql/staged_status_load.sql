-- The services after loading all staged status records.
-- uses: winning_statuses
SELECT s.* REPLACE (coalesce(w.status, s.status) AS status), w.record_id
FROM services s LEFT JOIN winning_statuses w ON w.service_id = s.id
