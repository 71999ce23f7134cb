-- Requests and outcomes per run.
-- uses: all_responses
SELECT source, run_at, count(*) AS responses, count(DISTINCT parts) AS requests,
       count(*) FILTER (status_code = 200) AS ok,
       count(*) FILTER (status_code IN (401, 403)) AS refused,
       count(*) FILTER (status_code = 404) AS not_found,
       count(*) FILTER (status_code IS NULL OR status_code = 429 OR status_code BETWEEN 500 AND 599) AS transient,
       count(*) FILTER (status_code NOT IN (200, 401, 403, 404, 429) AND status_code NOT BETWEEN 500 AND 599) AS other,
       max(fetched_at) AS finished_at,
       finished_at > run_at + CASE source WHEN 'languages' THEN INTERVAL 1 DAY ELSE INTERVAL 1 HOUR END AS overran
FROM all_responses
GROUP BY source, run_at
