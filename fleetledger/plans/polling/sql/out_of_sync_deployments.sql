-- Deployments whose last known sync state is out of sync.
-- uses: run_documents
SELECT service_type, service_name, environment, cluster,
       max(fetched_at) FILTER (sync = 'Synced') AS last_synced_at,
       count(*) FILTER (sync = 'OutOfSync') AS runs_out_of_sync,
       max(fetched_at) AS seen_at, last(health ORDER BY fetched_at, response_id) AS health
FROM (SELECT *, try(body ->> '$.status.sync.status') AS sync FROM run_documents)
WHERE sync IN ('Synced', 'OutOfSync')
GROUP BY ALL
HAVING last(sync ORDER BY fetched_at, response_id) = 'OutOfSync'
