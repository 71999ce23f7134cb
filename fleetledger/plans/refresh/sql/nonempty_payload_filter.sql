-- Usable language answers.
-- uses: language_answers
SELECT response_id, body FROM language_answers WHERE languages IS NOT NULL
