-- The state of each job's most recently started run, for DuckDB over job_runs.
WITH runs AS (
    SELECT run_id, arg_max_null(job_id, ord) AS job_id, arg_max_null(job_name, ord) AS job_name,
           arg_max_null(period_start_time, ord) AS start_time, arg_max_null(result_state, ord) AS result_state
    FROM (
        SELECT *, (result_state IS NOT NULL, coalesce(period_end_time, TIMESTAMPTZ '0001-01-01 00:00:00+00'),
                   coalesce(run_duration_seconds, -1), coalesce(job_name, ''), coalesce(creator_user_name, '')) AS ord
        FROM job_runs
    ) GROUP BY run_id
)
SELECT job_id, arg_max(run_id, (start_time, run_id)) AS last_run_id, max(start_time) AS last_start_time,
       arg_max_null(result_state, (start_time, run_id)) AS last_run_state
FROM runs GROUP BY job_id
