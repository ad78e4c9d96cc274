-- First stage to rerun for every unfinished feed window.
WITH stages(stage, pos) AS (VALUES ('bronze', 1), ('silver', 2), ('gold', 3), ('ml', 4)),
windows AS (SELECT DISTINCT feed, start_date, end_date FROM ingest_runs),
per_stage AS (
  SELECT feed, start_date, end_date, stage,
         bool_or(coalesce(lower(status) = 'succeeded', false)) AS done,
         lower(arg_max_null(status, (started_at, run_id))) AS last_status,
         count(*) AS attempts
  FROM ingest_runs GROUP BY ALL
),
grid AS (
  SELECT w.*, s.stage, s.pos, coalesce(p.done, false) AS done,
         coalesce(p.last_status, 'not_started') AS last_status, coalesce(p.attempts, 0) AS attempts
  FROM windows w CROSS JOIN stages s
  LEFT JOIN per_stage p ON p.feed = w.feed AND p.start_date = w.start_date AND p.end_date = w.end_date AND p.stage = s.stage
)
SELECT feed, start_date, end_date, stage, last_status, CAST(attempts AS BIGINT) AS attempts
FROM grid WHERE NOT done
QUALIFY row_number() OVER (PARTITION BY feed, start_date, end_date ORDER BY pos) = 1
