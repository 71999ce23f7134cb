-- Reported words and their classes.
-- uses: health_answers
SELECT reported, health, count(*) AS responses FROM health_answers
WHERE status_code = 200 AND problem IS NULL GROUP BY ALL
