-- Month-over-month total billing with gap months as zero, for DuckDB over rate_plans,
-- subscribers, usage_events.
WITH inv AS (
    WITH by_device AS (
        SELECT *, min(customer_id) OVER (PARTITION BY device_id) AS keep_id FROM subscribers
    ), one_per_device AS (
        SELECT * FROM by_device WHERE customer_id = keep_id
    ), by_phone AS (
        SELECT *, min(customer_id) OVER (PARTITION BY phone_number) AS keep_phone FROM one_per_device
    ), plans AS (
        SELECT plan_key, plan_name,
               CAST(CAST(monthly_charges_dollars AS VARCHAR) AS DECIMAL(18,2)) AS fee,
               TRY_CAST(trim(data_limit_gb) AS DECIMAL(12,4)) AS limit_gb,
               CAST(CAST(data_outside_allowance_per_mb AS VARCHAR) AS DECIMAL(10,6)) AS r_over,
               CAST(CAST(roam_data_charges_per_mb AS VARCHAR) AS DECIMAL(10,6)) AS r_rdata,
               CAST(CAST(roam_call_charges_per_min AS VARCHAR) AS DECIMAL(10,6)) AS r_rcall,
               CAST(CAST(roam_text_charges AS VARCHAR) AS DECIMAL(10,6)) AS r_rtext,
               CAST(CAST(international_call_charge_per_min AS VARCHAR) AS DECIMAL(10,6)) AS r_icall,
               CAST(CAST(international_text_charge AS VARCHAR) AS DECIMAL(10,6)) AS r_itext
        FROM rate_plans
    ), kept AS (
        SELECT b.customer_id, b.device_id, b.contract_start_dt, p.*
        FROM by_phone b JOIN plans p ON b.plan = p.plan_key
        WHERE b.customer_id = b.keep_phone
    ), events AS (
        SELECT DISTINCT device_id, event_type, minutes, bytes_transferred, event_ts FROM usage_events
    ), billable AS (
        SELECT k.customer_id, k.plan_key, strftime(e.event_ts AT TIME ZONE 'UTC', '%Y-%m') AS event_month, e.*
        FROM events e JOIN kept k
          ON e.device_id = k.device_id AND e.event_ts >= (CAST(k.contract_start_dt AS TIMESTAMP) AT TIME ZONE 'UTC')
    ), usage AS (
        SELECT customer_id, plan_key, event_month,
               CAST(CAST((CAST(coalesce(sum(bytes_transferred) FILTER (WHERE event_type = 'data_local'), 0) AS HUGEINT) * 1000 + 524288) // 1048576 AS DECIMAL(18,0)) * 0.001 AS DECIMAL(18,3)) AS data_local_mb,
               CAST(CAST((CAST(coalesce(sum(bytes_transferred) FILTER (WHERE event_type = 'data_roaming'), 0) AS HUGEINT) * 1000 + 524288) // 1048576 AS DECIMAL(18,0)) * 0.001 AS DECIMAL(18,3)) AS data_roaming_mb,
               CAST(coalesce(sum(ceil(minutes)) FILTER (WHERE event_type = 'call_mins_roaming'), 0) AS BIGINT) AS call_mins_roaming,
               CAST(count(*) FILTER (WHERE event_type = 'texts_roaming') AS BIGINT) AS texts_roaming,
               CAST(coalesce(sum(ceil(minutes)) FILTER (WHERE event_type = 'call_mins_international'), 0) AS BIGINT) AS call_mins_international,
               CAST(count(*) FILTER (WHERE event_type = 'texts_international') AS BIGINT) AS texts_international,
               CAST(count(*) AS BIGINT) AS event_count
        FROM billable GROUP BY customer_id, plan_key, event_month
    ), charged AS (
        SELECT u.*, p.plan_name, p.fee,
               CAST(round(CASE WHEN p.limit_gb IS NULL OR u.data_local_mb - p.limit_gb * 1024 <= 0 THEN 0
                               ELSE (u.data_local_mb - p.limit_gb * 1024) * p.r_over END, 2) AS DECIMAL(18,2)) AS c_over,
               CAST(round(u.data_roaming_mb * p.r_rdata, 2) AS DECIMAL(18,2)) AS c_rdata,
               CAST(round(u.call_mins_roaming * p.r_rcall, 2) AS DECIMAL(18,2)) AS c_rcall,
               CAST(round(u.texts_roaming * p.r_rtext, 2) AS DECIMAL(18,2)) AS c_rtext,
               CAST(round(u.call_mins_international * p.r_icall, 2) AS DECIMAL(18,2)) AS c_icall,
               CAST(round(u.texts_international * p.r_itext, 2) AS DECIMAL(18,2)) AS c_itext
        FROM usage u JOIN plans p USING (plan_key)
    )
    SELECT customer_id, event_month, plan_key, plan_name, fee AS monthly_charges,
           data_local_mb, data_roaming_mb, call_mins_roaming, texts_roaming,
           call_mins_international, texts_international, event_count,
           c_over AS data_charges_outside_allowance, c_rdata AS roaming_data_charges,
           c_rcall AS roaming_call_charges, c_rtext AS roaming_text_charges,
           c_icall AS international_call_charges, c_itext AS international_text_charges,
           CAST(fee + c_over + c_rdata + c_rcall + c_rtext + c_icall + c_itext AS DECIMAL(18,2)) AS total_charges
    FROM charged
), monthly AS (
    SELECT event_month, sum(total_charges) AS amount, count(*) AS n FROM inv GROUP BY event_month
), spine AS (
    SELECT strftime(m, '%Y-%m') AS event_month
    FROM range((SELECT strptime(min(event_month), '%Y-%m') FROM monthly),
               (SELECT strptime(max(event_month), '%Y-%m') FROM monthly) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m)
), full_months AS (
    SELECT s.event_month, CAST(coalesce(m.amount, 0) AS DECIMAL(18,2)) AS amount, coalesce(m.n, 0) AS invoice_count
    FROM spine s LEFT JOIN monthly m USING (event_month)
), lagged AS (
    SELECT *, lag(amount) OVER (ORDER BY event_month) AS prior_amount FROM full_months
)
SELECT event_month, amount, prior_amount, CAST(amount - prior_amount AS DECIMAL(18,2)) AS change_usd,
       CASE WHEN prior_amount > 0 THEN CAST(amount - prior_amount AS DOUBLE) / CAST(prior_amount AS DOUBLE) * 100.0 END
           AS change_pct,
       invoice_count
FROM lagged
