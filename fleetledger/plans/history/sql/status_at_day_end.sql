-- Each service's latest status on or before each day of the history.
SELECT day, service_id, status, date_created AS observed_at,
       (epoch_us(day + INTERVAL 1 DAY) - epoch_us(date_created)) / 1e6 AS age_seconds
FROM (SELECT DISTINCT date_created::DATE AS day FROM status_history)
JOIN status_history ON date_created::DATE <= day AND service_id IS NOT NULL AND status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY day, service_id ORDER BY date_created DESC, id DESC) = 1
