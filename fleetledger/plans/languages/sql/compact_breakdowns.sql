-- The stored form of every text that is a non-empty JSON object of numbers.
-- uses: json_members
WITH entries AS (
    SELECT text, min(place) AS first_place, arg_max(value, place) AS number,
           array_to_string([
               CASE WHEN unicode(c) < 127 THEN c
                    WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
                    ELSE printf('\u%04x\u%04x', 55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024) END
               FOR c IN regexp_extract_all(to_json(key)::VARCHAR, '.')
           ], '') AS name
    FROM json_members
    WHERE text NOT IN (SELECT text FROM json_members WHERE NOT is_number)
    GROUP BY text, key
)
SELECT text,
       lower('{' || string_agg(
           name || ':' || CASE json_type(number) WHEN 'DOUBLE' THEN number::DOUBLE::VARCHAR ELSE number::VARCHAR END,
           ',' ORDER BY first_place
       ) || '}') AS languages
FROM entries
GROUP BY text
