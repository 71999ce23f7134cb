-- Hourly counts of catalog services' observations at three levels.
-- uses: observations, service_catalog
SELECT CASE grouping(o.environment, c.service_type) WHEN 0 THEN 'type' WHEN 1 THEN 'environment'
           ELSE 'hour' END AS level,
       hour_start, coalesce(o.environment, '*') AS environment, coalesce(c.service_type, '*') AS service_type,
       count(*) FILTER (health = 'healthy') AS healthy, count(*) FILTER (health = 'degraded') AS degraded,
       count(*) FILTER (health NOT IN ('healthy', 'degraded')) AS unknown, count(DISTINCT service_id) AS services
FROM (SELECT *, date_trunc('hour', observed_at) AS hour_start FROM observations) o
JOIN service_catalog c USING (service_id)
GROUP BY hour_start, ROLLUP (o.environment, c.service_type)
