-- The ranked languages of every text that is a non-empty JSON object of numbers.
-- uses: json_members
SELECT text, lower(key) AS language, arg_max(value, place)::DOUBLE AS share,
       row_number() OVER (PARTITION BY text ORDER BY share DESC, language)::INT AS language_rank
FROM json_members
WHERE text NOT IN (SELECT text FROM json_members WHERE NOT is_number)
GROUP BY text, language
