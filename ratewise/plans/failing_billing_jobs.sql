-- Billing jobs with failures in the thirty days to 2027-01-01, for DuckDB over job_runs.
WITH reliability AS (
    WITH runs AS (
        SELECT run_id, arg_max_null(job_id, ord) AS job_id, arg_max_null(job_name, ord) AS job_name,
               arg_max_null(period_start_time, ord) AS start_time, arg_max_null(period_end_time, ord) AS end_time,
               arg_max_null(result_state, ord) AS result_state, arg_max_null(run_duration_seconds, ord) / 60.0 AS minutes
        FROM (
            SELECT *, (result_state IS NOT NULL, coalesce(period_end_time, TIMESTAMPTZ '0001-01-01 00:00:00+00'),
                       coalesce(run_duration_seconds, -1), coalesce(job_name, ''), coalesce(creator_user_name, '')) AS ord
            FROM job_runs
        ) GROUP BY run_id
    ), recent AS (
        SELECT * FROM runs
        WHERE CAST(start_time AT TIME ZONE 'UTC' AS DATE) >= DATE '2026-12-02'
          AND start_time < TIMESTAMPTZ '2027-01-01 00:00:00+00'
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY minutes) AS pos,
               count(minutes) OVER (PARTITION BY job_id) AS n_minutes
        FROM recent
    ), agg AS (
        SELECT job_id,
               arg_max(job_name, (start_time, run_id)) FILTER (WHERE job_name IS NOT NULL) AS job_name,
               count(*) AS run_count,
               count(*) FILTER (WHERE result_state = 'SUCCESS') AS success_count,
               count(*) FILTER (WHERE result_state IN ('FAILED', 'TIMED_OUT')) AS failure_count,
               avg(minutes) AS avg_duration_minutes,
               max(minutes) FILTER (WHERE minutes IS NOT NULL AND pos = CAST(ceil(0.95 * n_minutes) AS BIGINT))
                   AS p95_duration_minutes,
               max(end_time) AS last_run_ts,
               arg_max_null(result_state, (start_time, run_id)) AS last_run_state
        FROM ranked GROUP BY job_id
    )
    SELECT job_id, job_name, run_count, success_count, failure_count, avg_duration_minutes, p95_duration_minutes,
           last_run_ts, last_run_state,
           round(CAST(success_count AS DECIMAL(18,6)) * 100 / run_count, 1)::DOUBLE AS success_rate_pct,
           coalesce(job_name IN ('billing_anomaly_scan', 'billing_assistant_agent'), false) AS is_billing_job
    FROM agg
)
SELECT job_id, job_name, run_count, failure_count, success_rate_pct, last_run_state
FROM reliability WHERE is_billing_job AND failure_count > 0
