-- Each distinct language response with the text it is stored as, null unless usable, and any reason to quarantine it.
-- uses: json_documents, json_members, compact_breakdowns
SELECT r.*,
       CASE WHEN status_code = 200 THEN c.languages END AS languages,
       CASE WHEN status_code IS NULL THEN 'no_answer'
            WHEN status_code <> 200 THEN NULL
            WHEN d.kind IS NULL THEN 'invalid_json'
            WHEN d.kind <> 'OBJECT' THEN 'not_object'
            WHEN r.body IN (SELECT text FROM json_members WHERE NOT is_number) THEN 'wrong_shape' END AS problem
FROM (SELECT DISTINCT * FROM language_responses) r
LEFT JOIN json_documents d ON d.text = r.body
LEFT JOIN compact_breakdowns c ON c.text = r.body
