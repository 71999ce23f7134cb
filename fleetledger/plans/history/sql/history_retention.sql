-- The last 48 hours whole, and earlier rows where the status changed.
SELECT * FROM status_history
WINDOW service AS (PARTITION BY service_id ORDER BY date_created, id)
QUALIFY date_created >= max(date_created) OVER () - INTERVAL 48 HOUR
     OR (service_id IS NOT NULL AND (row_number() OVER service = 1 OR status IS DISTINCT FROM lag(status) OVER service))
