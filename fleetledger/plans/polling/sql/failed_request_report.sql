-- Responses other than 200, and when their request next succeeded.
-- uses: all_responses
SELECT f.source, f.response_id, f.run_at, array_to_string(f.parts, '/') AS request, f.status_code, f.error,
       min(s.fetched_at) AS recovered_at
FROM all_responses f
LEFT JOIN all_responses s ON s.source = f.source AND s.parts = f.parts AND s.fetched_at > f.fetched_at
    AND s.status_code = 200
WHERE f.status_code IS DISTINCT FROM 200
GROUP BY ALL
