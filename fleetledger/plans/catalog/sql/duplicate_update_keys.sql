-- Services that share an update key, compared with the one of greatest id.
SELECT id AS service_id, application AS application_id, service_name, service_type AS service_type_id,
       count(*) OVER twins AS group_size,
       max(id) OVER twins AS winner_id,
       status IS DISTINCT FROM last_value(status) OVER twins AS status_differs,
       languages IS DISTINCT FROM last_value(languages) OVER twins AS languages_differ
FROM services
WHERE application IS NOT NULL AND service_name IS NOT NULL AND service_type IS NOT NULL
WINDOW twins AS (
    PARTITION BY application, service_name, service_type ORDER BY id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY group_size > 1
