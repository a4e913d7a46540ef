-- Monthly cost of each job, divided among the runs that overlap its usage records.
WITH usage AS (
    SELECT record_id, any_value(sku_name) AS sku, any_value(usage_metadata.job_id) AS job_id, any_value(usage_quantity) AS quantity,
           any_value(usage_start_time) AS t0, any_value(usage_end_time) AS t1
    FROM platform_usage GROUP BY record_id
),
prices AS (SELECT sku_name, pricing."default" AS price, price_start_time AS p0, price_end_time AS p1 FROM list_prices
           WHERE pricing."default" IS NOT NULL),
records AS (
    SELECT record_id, job_id, strftime(t0, '%Y-%m') AS event_month, t0, t1, coalesce(quantity * (
               SELECT max_by(price, p0) FROM prices WHERE sku_name = sku AND p0 <= date_trunc('day', t0)
               AND (p1 IS NULL OR date_trunc('day', t0) < p1)), 0) AS cost
    FROM usage WHERE job_id IS NOT NULL
),
runs AS (
    SELECT CAST(job_id AS VARCHAR) AS job, period_start_time AS r0, period_end_time AS r1, result_state FROM job_runs
    WHERE period_end_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY result_state IS NOT NULL DESC, period_end_time DESC) = 1
),
meetings AS (
    SELECT record_id, result_state, epoch_us(least(t1, r1)) - epoch_us(greatest(t0, r0)) AS length
    FROM records JOIN runs ON job_id = job AND greatest(t0, r0) < least(t1, r1)
),
shares AS (
    SELECT record_id, sum(length) AS whole, coalesce(sum(length) FILTER (result_state = 'SUCCESS'), 0) AS good,
           coalesce(sum(length) FILTER (result_state IN ('FAILED', 'TIMED_OUT')), 0) AS bad
    FROM meetings GROUP BY record_id
)
SELECT job_id, event_month, sum(cost) AS total_usd, coalesce(sum(cost * good / whole), 0) AS succeeded_usd,
       coalesce(sum(cost * bad / whole), 0) AS failed_usd, coalesce(sum(cost * (whole - good - bad) / whole), 0) AS other_usd,
       coalesce(sum(cost) FILTER (whole IS NULL), 0) AS unassigned_usd
FROM records LEFT JOIN shares USING (record_id) GROUP BY job_id, event_month
