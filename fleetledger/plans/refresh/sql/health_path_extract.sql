-- The reported word of every sound deployment document.
-- uses: health_answers
SELECT response_id, coalesce(reported, 'Unknown') AS reported FROM health_answers
WHERE status_code = 200 AND problem IS NULL
