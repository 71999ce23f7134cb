-- The status that a refresh at the last logged run gives each catalog service, with its time and record id.
-- uses: answered_grid
SELECT service_id, (SELECT max(run_at) FROM health_responses) AS run_at,
       lower('{' || string_agg(to_json(environment) || ':"' || health || '"', ',' ORDER BY place) || '}') AS status,
       coalesce(max(fetched_at), (SELECT max(run_at) FROM health_responses)) AS observed_at,
       regexp_replace(md5((SELECT max(run_at) FROM health_responses) || '/' || service_id),
                      '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5') AS record_id
FROM answered_grid
GROUP BY service_id
