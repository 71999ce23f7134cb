-- Types and names on which the catalog and the health log disagree.
-- uses: service_catalog
WITH counted AS (
    SELECT * FROM health_responses WHERE cluster = 'drc' AND environment IN (SELECT environment FROM environments)
), targets AS (
    SELECT service_type, service_name, coalesce(services, 0) AS services, coalesce(polls, 0) AS polls, last_fetched_at,
           (SELECT count(DISTINCT run_at) FROM counted) * (SELECT count(DISTINCT environment) FROM environments)
               AS expected_polls
    FROM (SELECT service_type, service_name, count(*) AS services FROM service_catalog GROUP BY ALL)
    FULL JOIN (
        SELECT service_type, service_name, count(DISTINCT (run_at, environment)) AS polls,
               max(fetched_at) AS last_fetched_at
        FROM counted GROUP BY ALL
    ) USING (service_type, service_name)
)
SELECT service_type, service_name,
       CASE WHEN services = 0 THEN 'not_in_catalog' WHEN polls = 0 THEN 'never_polled'
            WHEN polls < expected_polls THEN 'incomplete' END AS finding,
       services, polls, expected_polls, last_fetched_at
FROM targets
WHERE finding IS NOT NULL
