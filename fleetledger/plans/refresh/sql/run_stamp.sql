-- The stamp of every logged run.
-- uses: all_responses
SELECT DISTINCT source, run_at, strftime(run_at, '%Y%m%d%H%M%S') AS run_stamp FROM all_responses
