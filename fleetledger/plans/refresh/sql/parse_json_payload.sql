-- Successful language answers, parsed.
-- uses: language_answers, breakdown_shares
SELECT response_id, problem, language,
       share FROM language_answers LEFT JOIN breakdown_shares ON text = body WHERE status_code = 200
