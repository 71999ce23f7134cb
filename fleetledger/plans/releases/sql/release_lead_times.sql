-- Each revision's way to production, and the first other revision that followed it there.
WITH named AS (
    SELECT DISTINCT * REPLACE (lower(environment) AS environment) FROM rollouts WHERE revision <> ''
), production AS (
    SELECT *, min(place) OVER (PARTITION BY service_type, service_name, revision) AS debut
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY service_type, service_name ORDER BY rolled_out_at, rollout_id) AS place
        FROM named WHERE environment = 'prod'
    )
), successors AS (
    SELECT service_type, service_name, own.revision, arg_min(later.rolled_out_at, later.place) AS replaced_at,
           arg_min(later.debut < own.debut, later.place) AS is_older
    FROM production own JOIN production later USING (service_type, service_name)
    WHERE own.place = own.debut AND later.place > own.place AND later.revision <> own.revision
    GROUP BY ALL
), releases AS (
    SELECT service_type, service_name, revision, min(rolled_out_at) AS first_at,
           min(rolled_out_at) FILTER (environment = 'prod') AS prod_at,
           min(rolled_out_at) FILTER (environment = 'staging') AS staged_at
    FROM named GROUP BY ALL
)
SELECT service_type, service_name, revision, first_at, prod_at,
       (epoch_us(prod_at) - epoch_us(first_at)) / 1e6 AS lead_seconds,
       CASE WHEN prod_at IS NOT NULL THEN coalesce(staged_at < prod_at, false) END AS via_staging, replaced_at,
       CASE WHEN prod_at IS NOT NULL THEN coalesce(is_older, false) END AS rolled_back
FROM releases LEFT JOIN successors USING (service_type, service_name, revision)
