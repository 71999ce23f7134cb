-- Usable language answers as stored.
-- uses: language_answers
SELECT response_id, languages FROM language_answers WHERE languages IS NOT NULL
