-- Open orders by account type, segment and days past due on 2026-12-31.
WITH accounts AS (
    SELECT customer_id, account_type, erp_segment, payment_terms_days
    FROM erp_accounts
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC NULLS LAST, erp_account_id DESC) = 1
),
open_orders AS (
    SELECT o.*, coalesce(a.account_type, 'UNKNOWN') AS type, coalesce(a.erp_segment, 'UNKNOWN') AS segment,
           DATE '2026-12-31' - (last_day(CAST(o.order_month || '-01' AS DATE)) + coalesce(a.payment_terms_days, 30)) AS late
    FROM (SELECT DISTINCT * FROM erp_orders) o LEFT JOIN accounts a USING (customer_id)
    WHERE o.collection_status IN ('PENDING', 'OVERDUE') AND o.order_month <= '2026-12'
)
SELECT type AS account_type, segment AS erp_segment,
       CASE WHEN late <= 0 THEN 'NOT_DUE' WHEN late <= 30 THEN '1-30' WHEN late <= 60 THEN '31-60'
            WHEN late <= 90 THEN '61-90' ELSE 'OVER_90' END AS age_bucket,
       count(*) AS order_count, count(DISTINCT customer_id) AS customer_count, sum(recognized_revenue_usd) AS open_usd
FROM open_orders GROUP BY ALL
