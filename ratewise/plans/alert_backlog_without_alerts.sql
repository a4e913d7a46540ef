-- Customers waiting for alerts when no alert was delivered yet, for DuckDB over rate_plans,
-- subscribers, usage_events.
WITH anomalies AS (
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
    ), scored AS (
        SELECT customer_id, event_month, plan_name, total_charges,
               roaming_data_charges + roaming_call_charges + roaming_text_charges AS roam,
               international_call_charges + international_text_charges AS intl,
               data_charges_outside_allowance AS ov,
               count(*) OVER w AS n, avg(total_charges) OVER w AS mean_t,
               stddev_samp(CAST(total_charges AS DOUBLE)) OVER w AS sd,
               sum(roaming_data_charges + roaming_call_charges + roaming_text_charges) OVER w AS sum_r,
               sum(international_call_charges + international_text_charges) OVER w AS sum_i,
               sum(data_charges_outside_allowance) OVER w AS sum_o
        FROM inv WINDOW w AS (PARTITION BY customer_id)
    ), fired AS (
        SELECT customer_id, event_month, plan_name, total_charges, 'total_charge_spike' AS anomaly_type,
               'Total charges ' || printf('%.2f', CAST(total_charges AS DOUBLE)) || ' vs customer mean '
               || printf('%.2f', CAST(mean_t AS DOUBLE)) || ' (z-score '
               || printf('%.1f', (CAST(total_charges AS DOUBLE) - CAST(mean_t AS DOUBLE)) / sd) || ')' AS anomaly_detail
        FROM scored WHERE n >= 2 AND sd > 0 AND (CAST(total_charges AS DOUBLE) - CAST(mean_t AS DOUBLE)) / sd > 2.0
        UNION ALL
        SELECT customer_id, event_month, plan_name, total_charges, 'roaming_spike',
               'Roaming charges ' || printf('%.2f', CAST(roam AS DOUBLE)) || ' vs customer mean '
               || printf('%.2f', CAST(sum_r AS DOUBLE) / n) || ' ('
               || printf('%.1f', CAST(roam AS DOUBLE) / (CAST(sum_r AS DOUBLE) / n)) || 'x)'
        FROM scored WHERE n >= 2 AND sum_r > 0 AND roam * n > 3 * sum_r
        UNION ALL
        SELECT customer_id, event_month, plan_name, total_charges, 'international_spike',
               'International charges ' || printf('%.2f', CAST(intl AS DOUBLE)) || ' vs customer mean '
               || printf('%.2f', CAST(sum_i AS DOUBLE) / n) || ' ('
               || printf('%.1f', CAST(intl AS DOUBLE) / (CAST(sum_i AS DOUBLE) / n)) || 'x)'
        FROM scored WHERE n >= 2 AND sum_i > 0 AND intl * n > 3 * sum_i
        UNION ALL
        SELECT customer_id, event_month, plan_name, total_charges, 'data_overage_spike',
               'Data overage charges ' || printf('%.2f', CAST(ov AS DOUBLE)) || ' vs customer mean '
               || printf('%.2f', CAST(sum_o AS DOUBLE) / n) || ' ('
               || printf('%.1f', CAST(ov AS DOUBLE) / (CAST(sum_o AS DOUBLE) / n)) || 'x) on plan ' || plan_name
        FROM scored WHERE n >= 2 AND sum_o > 0 AND ov * n > 3 * sum_o
    )
    SELECT CAST(customer_id AS VARCHAR) || '-' || event_month || '-' || anomaly_type AS anomaly_id,
           customer_id, event_month, anomaly_type, plan_name, total_charges, anomaly_detail,
           TIMESTAMP '2027-01-01 00:00:00' AS detected_at
    FROM fired
)
SELECT customer_id, count(*) AS pending_count, min(event_month) AS oldest_pending_month,
       max(total_charges) AS max_pending_total
FROM anomalies GROUP BY customer_id
