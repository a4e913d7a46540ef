-- Metered monthly usage per device (before pricing), for DuckDB over rate_plans, subscribers, usage_events.
WITH by_device AS (
    SELECT *, min(customer_id) OVER (PARTITION BY device_id) AS keep_id FROM subscribers
), one_per_device AS (
    SELECT * FROM by_device WHERE customer_id = keep_id
), by_phone AS (
    SELECT *, min(customer_id) OVER (PARTITION BY phone_number) AS keep_phone FROM one_per_device
), kept AS (
    SELECT b.customer_id, b.device_id, b.contract_start_dt
    FROM by_phone b JOIN rate_plans p ON b.plan = p.plan_key
    WHERE b.customer_id = b.keep_phone
), events AS (
    SELECT DISTINCT device_id, event_type, minutes, bytes_transferred, event_ts FROM usage_events
), billable AS (
    SELECT k.customer_id, strftime(e.event_ts AT TIME ZONE 'UTC', '%Y-%m') AS event_month, e.*
    FROM events e JOIN kept k
      ON e.device_id = k.device_id AND e.event_ts >= (CAST(k.contract_start_dt AS TIMESTAMP) AT TIME ZONE 'UTC')
)
SELECT device_id, event_month, customer_id,
       CAST(CAST((CAST(coalesce(sum(bytes_transferred) FILTER (WHERE event_type = 'data_local'), 0) AS HUGEINT) * 1000 + 524288) // 1048576 AS DECIMAL(18,0)) * 0.001 AS DECIMAL(18,3)) AS data_local_mb,
       CAST(CAST((CAST(coalesce(sum(bytes_transferred) FILTER (WHERE event_type = 'data_roaming'), 0) AS HUGEINT) * 1000 + 524288) // 1048576 AS DECIMAL(18,0)) * 0.001 AS DECIMAL(18,3)) AS data_roaming_mb,
       CAST(coalesce(sum(ceil(minutes)) FILTER (WHERE event_type = 'call_mins_roaming'), 0) AS BIGINT) AS call_mins_roaming,
       CAST(count(*) FILTER (WHERE event_type = 'texts_roaming') AS BIGINT) AS texts_roaming,
       CAST(coalesce(sum(ceil(minutes)) FILTER (WHERE event_type = 'call_mins_international'), 0) AS BIGINT) AS call_mins_international,
       CAST(count(*) FILTER (WHERE event_type = 'texts_international') AS BIGINT) AS texts_international,
       CAST(count(*) AS BIGINT) AS event_count
FROM billable GROUP BY device_id, event_month, customer_id
