-- The board once all answers have arrived.
-- uses: service_catalog, latest_health_answers
SELECT application_id, environment, count(*) FILTER (health = 'healthy') AS healthy,
       count(*) FILTER (health = 'degraded') AS degraded, count(*) FILTER (health = 'unknown') AS unknown,
       CASE WHEN bool_or(health = 'degraded') THEN 'degraded' WHEN bool_or(health = 'unknown') THEN 'unknown'
           ELSE 'healthy' END AS overall,
       max(fetched_at) AS as_of
FROM service_catalog JOIN latest_health_answers USING (service_type, service_name)
GROUP BY application_id, environment
