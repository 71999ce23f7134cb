-- Every stored text that is strict JSON. DuckDB by itself would also accept trailing commas, NaN and Infinity.
SELECT text, CASE WHEN json_valid(text) THEN text::JSON END AS document, json_type(document) AS kind
FROM (
    SELECT languages AS text FROM services UNION SELECT status FROM services UNION SELECT status FROM status_history
    UNION SELECT body FROM language_responses UNION SELECT body FROM health_responses
)
WHERE json_valid(text) AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'),
    '(?i),\s*[}\]]|nan|inf')
