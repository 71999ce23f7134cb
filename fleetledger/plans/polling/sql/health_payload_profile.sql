-- Every path and kind of value in the successful deployment documents.
-- uses: json_documents
WITH RECURSIVE successes AS (
    SELECT DISTINCT response_id, run_at, body FROM health_responses WHERE status_code = 200
), nodes(body, trail, path, node) AS (
    SELECT text, '', '$', document FROM json_documents WHERE kind = 'OBJECT' AND text IN (SELECT body FROM successes)
    UNION ALL
    SELECT body, trail || '/' || max(m.id),
           n.path || CASE json_type(n.node) WHEN 'ARRAY' THEN '[]' ELSE '.' || m.key END, arg_max(m.value, m.id)
    FROM nodes n, json_each(n.node) AS m
    WHERE json_type(n.node) IN ('OBJECT', 'ARRAY')
    GROUP BY body, trail, n.path, n.node, m.key
)
SELECT path,
       CASE coalesce(json_type(node), 'NULL')
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       count(DISTINCT response_id) AS responses, count(*) AS occurrences, min(run_at) AS first_run,
       max(run_at) AS last_run
FROM nodes JOIN successes USING (body)
WHERE trail <> ''
GROUP BY ALL
