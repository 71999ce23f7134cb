-- The services after a language refresh from the log.
-- uses: latest_language_answers
SELECT s.* REPLACE (coalesce(a.languages, s.languages) AS languages), a.languages IS NOT NULL AS refreshed
FROM services s LEFT JOIN latest_language_answers a ON a.service_id = s.id
