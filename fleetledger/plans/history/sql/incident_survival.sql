-- The Kaplan-Meier curve of incident lengths in whole hours.
-- uses: incidents
WITH lengths AS (
    SELECT environment, floor((epoch_us(coalesce(ended_at, times[-1])) - epoch_us(started_at)) / 3.6e9 + 0.5)::BIGINT
               AS hours,
           count(*) AS total, count(ended_at) AS recovered
    FROM incidents GROUP BY ALL
), steps AS (
    SELECT environment, hours,
           (SELECT sum(total) FROM lengths m WHERE m.environment = l.environment AND m.hours >= l.hours)::BIGINT
               AS at_risk, recovered
    FROM lengths l WHERE recovered > 0
)
SELECT *, product(1 - recovered / at_risk) OVER (PARTITION BY environment ORDER BY hours) AS survival FROM steps
