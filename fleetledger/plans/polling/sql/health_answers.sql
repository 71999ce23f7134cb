-- Each distinct health response with what it reports, the health that makes, and any reason to quarantine it.
-- uses: json_documents, json_members
WITH statuses AS (
    SELECT text, arg_max(value, place) AS node FROM json_members WHERE key = 'status' GROUP BY text
), healths AS (
    SELECT text, arg_max(m.value, m.id) AS node FROM statuses, json_each(node) AS m WHERE m.key = 'health' GROUP BY text
), words AS (
    SELECT text, arg_max(m.value, m.id) AS node FROM healths, json_each(node) AS m WHERE m.key = 'status' GROUP BY text
)
SELECT r.*,
       CASE WHEN status_code = 200 AND json_type(w.node) = 'VARCHAR' THEN w.node ->> '$' END AS reported,
       CASE WHEN reported = 'Healthy' THEN 'healthy'
            WHEN reported IN ('Suspended', 'Progressing', 'Missing', 'Degraded') THEN 'degraded'
            ELSE 'unknown' END AS health,
       CASE WHEN status_code IS NULL THEN 'no_answer'
            WHEN status_code <> 200 THEN NULL
            WHEN d.kind IS NULL THEN 'invalid_json'
            WHEN d.kind <> 'OBJECT' THEN 'not_object'
            WHEN json_type(s.node) <> 'OBJECT' OR json_type(h.node) <> 'OBJECT' THEN 'wrong_shape' END AS problem
FROM (SELECT DISTINCT * FROM health_responses) r
LEFT JOIN json_documents d ON d.text = r.body
LEFT JOIN statuses s ON s.text = r.body
LEFT JOIN healths h ON h.text = r.body
LEFT JOIN words w ON w.text = r.body
