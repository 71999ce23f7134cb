-- Each service's signals against those of the other services of its type.
-- uses: observations
WITH steps AS (
    SELECT service_id, t.service_type, environment,
           CASE WHEN health IN ('healthy', 'degraded') THEN health ELSE 'unknown' END AS state,
           lag(state) OVER (PARTITION BY service_id, environment ORDER BY observed_at) AS previous
    FROM observations JOIN services s ON s.id = service_id JOIN service_types t ON t.id = s.service_type
    WHERE t.service_type IS NOT NULL
), rates AS (
    SELECT service_id, service_type, signal, avg(holds::INT) AS rate, count(*) AS trials
    FROM (
        SELECT service_id, service_type,
               unnest(['degraded', 'degraded_in_production', 'unknown', 'changing']) AS signal,
               unnest([state = 'degraded', CASE WHEN environment = 'prod' THEN state = 'degraded' END,
                       state = 'unknown', state <> previous]) AS holds
        FROM steps
    )
    WHERE holds IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, avg(rate) OVER peers AS usual_rate,
           (rate - usual_rate) / sqrt(var_pop(rate) OVER peers + (usual_rate * (1 - usual_rate) + 1 / trials) / trials)
               AS deviation
    FROM rates
    WINDOW peers AS (PARTITION BY service_type,
        signal ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
), scored AS (
    SELECT service_id, service_type, max(trials) OVER service AS observations,
           round(sqrt(sum(deviation * deviation) OVER service), 6) AS score, signal, rate, usual_rate
    FROM compared WHERE usual_rate IS NOT NULL
    WINDOW service AS (PARTITION BY service_id)
    QUALIFY row_number() OVER (service ORDER BY round(abs(deviation), 6) DESC, signal DESC) = 1
)
SELECT row_number() OVER (ORDER BY score DESC, service_id) AS place, * FROM scored
