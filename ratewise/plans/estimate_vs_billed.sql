-- Live estimate against the invoice total per month, for DuckDB over rate_plans, subscribers, usage_events.
WITH by_device AS (
    SELECT *, min(customer_id) OVER (PARTITION BY device_id) AS keep_id FROM subscribers
), one_per_device AS (
    SELECT * FROM by_device WHERE customer_id = keep_id
), by_phone AS (
    SELECT *, min(customer_id) OVER (PARTITION BY phone_number) AS keep_phone FROM one_per_device
), kept AS (
    SELECT b.customer_id, b.device_id, b.contract_start_dt, p.plan_name, p.monthly_charges_dollars AS fee,
           CAST(TRY_CAST(trim(p.data_limit_gb) AS DECIMAL(12,4)) AS DOUBLE) AS limit_gb,
           upper(trim(p.data_limit_gb)) = 'UNLIMITED' AS unlimited,
           p.data_outside_allowance_per_mb AS r_over, p.roam_data_charges_per_mb AS r_rdata,
           p.roam_call_charges_per_min AS r_rcall, p.international_call_charge_per_min AS r_icall
    FROM by_phone b LEFT JOIN rate_plans p ON b.plan = p.plan_key
    WHERE b.customer_id = b.keep_phone
), events AS (
    SELECT DISTINCT device_id, event_type, minutes, bytes_transferred, event_ts FROM usage_events
), usage AS (
    SELECT k.customer_id, e.device_id, strftime(e.event_ts AT TIME ZONE 'UTC', '%Y-%m') AS event_month,
           any_value(k.plan_name) AS plan_name, any_value(k.fee) AS fee, any_value(k.limit_gb) AS limit_gb,
           any_value(k.unlimited) AS unlimited, any_value(k.r_over) AS r_over, any_value(k.r_rdata) AS r_rdata,
           any_value(k.r_rcall) AS r_rcall, any_value(k.r_icall) AS r_icall,
           coalesce(sum(e.bytes_transferred) FILTER (WHERE e.event_type = 'data_local'), 0) / 1048576.0 AS data_local_mb,
           coalesce(sum(e.bytes_transferred) FILTER (WHERE e.event_type = 'data_roaming'), 0) / 1048576.0 AS data_roaming_mb,
           CAST(coalesce(sum(ceil(e.minutes)) FILTER (WHERE e.event_type = 'call_mins_roaming'), 0) AS BIGINT) AS call_mins_roaming,
           CAST(coalesce(sum(ceil(e.minutes)) FILTER (WHERE e.event_type = 'call_mins_international'), 0) AS BIGINT)
               AS call_mins_international,
           count(*) FILTER (WHERE e.event_type = 'texts_roaming') AS texts_roaming,
           count(*) FILTER (WHERE e.event_type = 'texts_international') AS texts_international,
           max(e.event_ts) AS last_event_ts, count(*) AS record_count
    FROM events e JOIN kept k
      ON e.device_id = k.device_id AND e.event_ts >= (CAST(k.contract_start_dt AS TIMESTAMP) AT TIME ZONE 'UTC')
    GROUP BY k.customer_id, e.device_id, event_month
), estimates AS (
    SELECT *,
           CASE WHEN r_over IS NULL THEN NULL WHEN unlimited OR limit_gb IS NULL THEN 0.0
                ELSE greatest(0.0, (data_local_mb - limit_gb * 1024.0) * r_over) END AS estimated_overage_charge,
           data_roaming_mb * r_rdata + call_mins_roaming * r_rcall AS estimated_roaming_charge,
           call_mins_international * r_icall AS estimated_intl_charge
    FROM usage
), running AS (
    SELECT customer_id, device_id, event_month, plan_name, data_local_mb, data_roaming_mb, call_mins_roaming,
           call_mins_international, texts_roaming, texts_international, last_event_ts, record_count,
           estimated_overage_charge, estimated_roaming_charge, estimated_intl_charge,
           fee + estimated_overage_charge + estimated_roaming_charge + estimated_intl_charge AS estimated_total_charge
    FROM estimates
), inv AS (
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
), est AS (
    SELECT event_month, customer_id, sum(estimated_total_charge) AS est FROM running GROUP BY ALL
), bill AS (
    SELECT event_month, customer_id, CAST(sum(total_charges) AS DOUBLE) AS bill FROM inv GROUP BY ALL
), both_sides AS (
    SELECT coalesce(e.event_month, b.event_month) AS event_month, e.customer_id AS ce, b.customer_id AS cb, e.est, b.bill
    FROM est e FULL OUTER JOIN bill b ON e.event_month = b.event_month AND e.customer_id = b.customer_id
)
SELECT event_month, coalesce(sum(est), 0.0) AS estimated_total, coalesce(sum(bill), 0.0) AS billed_total,
       coalesce(sum(bill), 0.0) - coalesce(sum(est), 0.0) AS gap_usd, count(ce) AS customers_estimated,
       count(cb) AS customers_billed, count(*) FILTER (WHERE ce IS NOT NULL AND cb IS NOT NULL) AS customers_both
FROM both_sides GROUP BY event_month
