-- Incidents of three or more degraded observations.
-- uses: incidents
SELECT service_id, environment, started_at, times[3] AS raised_at,
       ended_at AS resolved_at FROM incidents WHERE len(times) >= 3
