-- Runs of equal stored text among each repository's usable responses.
-- uses: language_answers
WITH usable AS (
    SELECT application, service_type, service_name, fetched_at, arg_max(languages, response_id) AS languages
    FROM language_answers WHERE language_answers.languages IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY application, service_type, service_name ORDER BY fetched_at)
            - row_number() OVER (PARTITION BY application, service_type, service_name, languages ORDER BY fetched_at)
                AS island
    FROM usable
)
SELECT application, service_type, service_name, (row_number() OVER repository)::INT AS version, languages,
       min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER repository AS valid_to, count(*) AS responses
FROM islands
GROUP BY application, service_type, service_name, languages, island
WINDOW repository AS (PARTITION BY application, service_type, service_name ORDER BY min(fetched_at))
