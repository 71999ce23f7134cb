-- Chains of an application's production incidents that overlap or touch.
-- uses: incidents
WITH spans AS (
    SELECT s.application AS application_id, service_id, started_at,
           coalesce(ended_at, (SELECT max(date_created) FROM status_history)) AS ended_at
    FROM incidents JOIN services s ON s.id = service_id
    WHERE environment = 'prod' AND s.application IS NOT NULL
), at_start AS (
    SELECT i.*, count(*) AS in_progress, bool_and(j.started_at = i.started_at) AS opens
    FROM spans i JOIN spans j ON j.application_id = i.application_id AND i.started_at BETWEEN j.started_at
        AND j.ended_at
    GROUP BY ALL
)
SELECT application_id, outage AS started_at, max(ended_at) AS ended_at, count(*) AS incidents,
       count(DISTINCT service_id) AS services, max(in_progress) AS peak_incidents
FROM (SELECT *, max(started_at) FILTER (opens) OVER (PARTITION BY application_id ORDER BY started_at)
    AS outage FROM at_start)
GROUP BY application_id, outage
