-- The stationary distribution of each smoothed chain, from its balance equations by Cramer's rule.
-- uses: observations
WITH steps AS (
    SELECT s.application AS application_id, environment,
           CASE health WHEN 'healthy' THEN 'h' WHEN 'degraded' THEN 'd' ELSE 'u' END AS state,
           lag(state) OVER (PARTITION BY service_id, environment ORDER BY observed_at) AS previous
    FROM observations JOIN services s ON s.id = service_id
    WHERE s.application IS NOT NULL
), chains AS (
    SELECT application_id, environment, count(*) AS transitions,
           (count_if(previous || state = 'hh') + 1) / (count_if(previous = 'h') + 3) AS hh,
           (count_if(previous || state = 'hd') + 1) / (count_if(previous = 'h') + 3) AS hd,
           (count_if(previous || state = 'dh') + 1) / (count_if(previous = 'd') + 3) AS dh,
           (count_if(previous || state = 'dd') + 1) / (count_if(previous = 'd') + 3) AS dd,
           (count_if(previous || state = 'uh') + 1) / (count_if(previous = 'u') + 3) AS uh,
           (count_if(previous || state = 'ud') + 1) / (count_if(previous = 'u') + 3) AS ud,
           (1 - hh + uh) * (1 - dd + ud) - (uh - dh) * (ud - hd) AS determinant
    FROM steps WHERE previous IS NOT NULL GROUP BY application_id, environment
)
SELECT application_id, environment, transitions,
       (uh * (1 - dd + ud) - (uh - dh) * ud) / determinant AS healthy_share,
       (ud * (1 - hh + uh) - (ud - hd) * uh) / determinant AS degraded_share,
       1 - healthy_share - degraded_share AS unknown_share
FROM chains
