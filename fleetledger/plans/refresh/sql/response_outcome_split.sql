-- Only code 200 is a success.
-- uses: all_responses
SELECT source, response_id, status_code, status_code IS NOT DISTINCT FROM 200 AS succeeded FROM all_responses
