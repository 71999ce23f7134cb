-- Each application with the smallest one that it reaches through shared deployment names.
-- uses: service_catalog
WITH RECURSIVE links AS (
    SELECT DISTINCT a.application_id AS one, b.application_id AS other
    FROM service_catalog a
    JOIN service_catalog b ON a.service_type || '-' || a.service_name = b.service_type || '-' || b.service_name
), reach(application_id, reached) AS (
    SELECT id, id FROM applications
    UNION
    SELECT other, reached FROM reach JOIN links ON one = application_id AND reached < other
)
SELECT application_id, min(reached) AS group_id, count(*) OVER (PARTITION BY min(reached)) AS group_size
FROM reach
GROUP BY application_id
