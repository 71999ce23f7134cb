-- Every pair of one application's services with enough onset hours in common.
-- uses: observations
WITH onsets AS (
    SELECT s.application, service_id, list(DISTINCT date_trunc('hour', observed_at)) AS hours
    FROM (
        SELECT * FROM observations WHERE environment = 'prod'
        QUALIFY health = 'degraded' AND lag(health) OVER (PARTITION BY service_id ORDER BY observed_at) = 'healthy'
    ) JOIN services s ON s.id = service_id
    GROUP BY ALL
)
SELECT a.service_id AS service_a, b.service_id AS service_b, a.application AS application_id,
       len(list_intersect(a.hours, b.hours)) AS shared_hours,
       shared_hours / (len(a.hours) + len(b.hours) - shared_hours) AS jaccard
FROM onsets a JOIN onsets b ON a.application = b.application AND a.service_id < b.service_id
WHERE shared_hours >= 3 AND jaccard >= 0.5
