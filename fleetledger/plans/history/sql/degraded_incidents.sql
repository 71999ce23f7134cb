-- The log of incidents.
-- uses: incidents
SELECT service_id, environment, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       len(times) AS degraded_observations
FROM incidents
