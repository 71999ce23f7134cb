-- Each linked service with the smallest one that it reaches.
-- uses: co_failing_services
WITH RECURSIVE links AS (
    SELECT service_a AS one, service_b AS other, application_id FROM co_failing_services
    UNION ALL SELECT service_b, service_a, application_id FROM co_failing_services
), reach(service_id, application_id, reached) AS (
    SELECT one, application_id, one FROM links
    UNION
    SELECT other, links.application_id, reached FROM reach JOIN links ON one = service_id AND reached < other
)
SELECT service_id, application_id, min(reached) AS domain_id, count(*) OVER (PARTITION BY min(reached)) AS domain_size
FROM reach
GROUP BY service_id, application_id
