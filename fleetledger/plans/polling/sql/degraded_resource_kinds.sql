-- Degraded resources by environment and kind.
-- uses: run_documents
SELECT environment, kind, count(*) AS sightings, count(*) FILTER (failing) AS degraded,
       count(*) FILTER (failing AND health <> 'degraded') AS degraded_unnoticed, degraded / sightings AS degraded_share
FROM (
    SELECT environment, health, resource ->> 'kind' AS kind,
           (resource ->> '$.health.status') IN ('Suspended', 'Progressing', 'Missing', 'Degraded') AS failing
    FROM (SELECT *, unnest(try(json_extract(body, '$.status.resources[*]'))) AS resource FROM run_documents)
)
WHERE kind IS NOT NULL
GROUP BY environment, kind
