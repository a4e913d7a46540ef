-- Running monthly usage and charge estimates over all usage, for DuckDB over rate_plans, subscribers, usage_events.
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
)
SELECT * FROM running
