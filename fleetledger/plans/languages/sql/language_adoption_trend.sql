-- Language use at each run, from every repository's latest usable response up to that run.
-- uses: language_answers, breakdown_shares
WITH states AS (
    SELECT r.run_at, a.body
    FROM (SELECT DISTINCT run_at FROM language_responses) r
    JOIN language_answers a ON a.run_at <= r.run_at AND a.languages IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r.run_at, application, service_type, service_name ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)
SELECT run_at, language, count(*) AS repositories, count(*) FILTER (language_rank = 1) AS primary_repositories,
       sum(share) / fleet AS fleet_share
FROM (SELECT *, count(*) OVER (PARTITION BY run_at) AS fleet FROM states)
JOIN breakdown_shares ON text = body
GROUP BY run_at, language, fleet
