-- When each customer's data use of a month reaches 80 and 100 percent of the plan's allowance.
WITH by_device AS (SELECT * FROM subscribers QUALIFY customer_id = min(customer_id) OVER (PARTITION BY device_id)),
kept AS (SELECT * FROM by_device QUALIFY customer_id = min(customer_id) OVER (PARTITION BY phone_number)),
limited AS (
    SELECT k.customer_id, k.device_id, k.contract_start_dt, TRY_CAST(trim(p.data_limit_gb) AS DECIMAL(12, 4)) AS gb
    FROM kept k JOIN rate_plans p ON k.plan = p.plan_key
),
instants AS (
    SELECT l.customer_id, strftime(e.event_ts, '%Y-%m') AS event_month, e.event_ts, max(l.gb) AS gb,
           coalesce(sum(e.bytes_transferred), 0) AS bytes
    FROM (SELECT DISTINCT * FROM usage_events WHERE event_type = 'data_local') e
    JOIN (SELECT DISTINCT * FROM limited) l ON e.device_id = l.device_id AND e.event_ts >= CAST(l.contract_start_dt AS TIMESTAMPTZ)
    WHERE l.gb IS NOT NULL
    GROUP BY ALL
),
running AS (
    SELECT *, sum(bytes) OVER (PARTITION BY customer_id, event_month ORDER BY event_ts) AS used FROM instants
)
SELECT customer_id, event_month, CAST(t.pct AS INTEGER) AS threshold_pct, min(event_ts) AS reached_at, min(used) AS used_bytes
FROM running, (VALUES (80), (100)) t(pct)
WHERE used * 100 >= gb * 1073741824 * t.pct
GROUP BY ALL
