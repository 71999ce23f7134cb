-- Each hour's share of unknown beside the median of the 24 hours before.
-- uses: observations
SELECT hour_start, environment, seen AS observations, unknowns / seen AS unknown_share,
       median(unknowns / seen) OVER (
           PARTITION BY environment ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING
               AND INTERVAL 1 HOUR PRECEDING
       ) AS baseline_share,
       unknowns * 10 >= seen * 9 AS blind
FROM (
    SELECT date_trunc('hour', observed_at) AS hour_start, environment, count(*) AS seen,
           count(*) FILTER (health = 'unknown') AS unknowns
    FROM observations GROUP BY ALL
)
