-- The environments and healths of every text that is a JSON object of strings.
-- uses: json_members
SELECT text AS status, key AS environment, arg_max(value, place) ->> '$' AS health
FROM json_members
WHERE text NOT IN (SELECT text FROM json_members WHERE NOT is_string)
GROUP BY text, key
