-- Responses that fail validation.
-- uses: language_answers, health_answers
SELECT 'languages' AS source, response_id, run_at, problem AS reason,
       body FROM language_answers WHERE problem IS NOT NULL
UNION ALL
SELECT 'health', response_id, run_at, problem, body FROM health_answers WHERE problem IS NOT NULL
