-- Approved procurement cost per category and month with rank and prior month, for DuckDB over
-- procurement_costs.
WITH monthly AS (
    SELECT cost_month AS event_month, cost_category, cost_type,
           sum(cost_usd) AS total_cost_usd, count(*) AS po_count, count(DISTINCT vendor_name) AS vendor_count
    FROM (SELECT DISTINCT * FROM procurement_costs WHERE approval_status = 'APPROVED')
    GROUP BY ALL
), per_cat AS (
    SELECT event_month, cost_category, sum(total_cost_usd) AS cost_usd FROM monthly GROUP BY ALL
)
SELECT c.event_month, c.cost_category, c.cost_usd,
       CAST(dense_rank() OVER (PARTITION BY c.event_month ORDER BY c.cost_usd DESC) AS INTEGER) AS rank,
       p.cost_usd AS prior_cost_usd,
       CASE WHEN p.cost_usd > 0 THEN (c.cost_usd - p.cost_usd) / p.cost_usd * 100.0 END AS change_pct
FROM per_cat c LEFT JOIN per_cat p
  ON p.cost_category = c.cost_category
 AND p.event_month = strftime(strptime(c.event_month, '%Y-%m') - INTERVAL 1 MONTH, '%Y-%m')
