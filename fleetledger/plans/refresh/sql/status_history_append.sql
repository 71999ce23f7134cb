-- The history with every readable staged record that it lacked.
-- uses: dated_records
SELECT *, false AS appended FROM status_history
UNION ALL
SELECT id, service_id, status, created_at, true
FROM dated_records
WHERE created_at IS NOT NULL AND id NOT IN (SELECT id FROM status_history)
