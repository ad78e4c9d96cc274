-- Latest attempt of every stage of every feed window.
SELECT feed, start_date, end_date, stage,
       arg_max_null(run_id, (started_at, run_id)) AS run_id,
       lower(arg_max_null(status, (started_at, run_id))) AS status,
       arg_max_null((epoch_us(ended_at) - epoch_us(started_at)) / 1e6, (started_at, run_id)) AS duration_s,
       count(*) AS n_attempts,
       bool_or(coalesce(lower(status) = 'succeeded', false)) AS ever_succeeded
FROM ingest_runs
GROUP BY feed, start_date, end_date, stage
