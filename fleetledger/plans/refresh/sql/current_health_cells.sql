-- Current health per catalog service and environment, with the cause of each unknown.
-- uses: answered_grid
SELECT service_id, environment, health, reported,
       CASE WHEN health = 'unknown' THEN
           CASE WHEN response_id IS NULL THEN 'never_asked' WHEN status_code IS NULL THEN 'no_answer'
                WHEN status_code <> 200 THEN 'http_error' WHEN reported IS NULL THEN 'unreadable' ELSE 'other_value' END
       END AS cause,
       fetched_at
FROM answered_grid
