-- Job runs of 2024-01-01 to 2026-12-31, one per run, loaded on 2027-01-01, for DuckDB over job_runs.
SELECT run_id, arg_max_null(job_id, ord) AS job_id, arg_max_null(workspace_id, ord) AS workspace_id,
       arg_max_null(job_name, ord) AS job_name, arg_max_null(creator_user_name, ord) AS creator_user_name,
       arg_max_null(run_name, ord) AS run_name, arg_max_null(run_type, ord) AS run_type,
       arg_max_null(trigger_type, ord) AS trigger_type, arg_max_null(period_start_time, ord) AS start_time,
       arg_max_null(period_end_time, ord) AS end_time, arg_max_null(result_state, ord) AS result_state,
       arg_max_null(run_duration_seconds, ord) / 60.0 AS run_duration_minutes, TIMESTAMP '2027-01-01 00:00:00' AS ingested_at
FROM (
    SELECT *, (result_state IS NOT NULL, coalesce(period_end_time, TIMESTAMPTZ '0001-01-01 00:00:00+00'),
               coalesce(run_duration_seconds, -1), coalesce(job_name, ''), coalesce(creator_user_name, '')) AS ord
    FROM job_runs
    WHERE period_start_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
      AND period_start_time < TIMESTAMPTZ '2027-01-01 00:00:00+00'
) GROUP BY run_id
