-- Repositories whose first and last usable responses have different primary languages.
-- uses: language_answers, breakdown_shares
WITH led AS (
    SELECT application, service_type, service_name, fetched_at, body, language,
           row_number() OVER repository AS place, lag(language) OVER repository AS previous
    FROM language_answers JOIN breakdown_shares ON text = body AND language_rank = 1
    WHERE status_code = 200
    WINDOW repository AS (PARTITION BY application, service_type, service_name ORDER BY fetched_at, response_id)
), ends AS (
    SELECT application, service_type, service_name,
           arg_min(language, place) AS from_language, arg_max(language, place) AS to_language,
           arg_max(fetched_at, place) FILTER (previous <> language) AS switched_at,
           arg_min(body, place) AS first_body, arg_max(body, place) AS last_body
    FROM led GROUP BY ALL
)
SELECT ends.* EXCLUDE (first_body, last_body), coalesce(earliest.share, 0) AS share_before, newest.share AS share_after
FROM ends
LEFT JOIN breakdown_shares earliest ON earliest.text = first_body AND earliest.language = to_language
JOIN breakdown_shares newest ON newest.text = last_body AND newest.language = to_language
WHERE from_language <> to_language
