-- Services whose stored status is not that of their latest history row.
SELECT coalesce(s.id, h.service_id) AS service_id,
       CASE WHEN s.id IS NULL THEN 'no_service' WHEN h.id IS NULL THEN 'no_history' ELSE 'differs' END AS finding,
       s.status AS stored_status, h.status AS history_status, h.date_created AS history_at
FROM services s
FULL JOIN (
    SELECT * FROM status_history WHERE service_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY date_created DESC, id DESC) = 1
) h ON h.service_id = s.id
WHERE s.id IS NULL OR s.status IS DISTINCT FROM h.status
