-- Approved procurement cost, order and vendor counts by month, category and type, for DuckDB over procurement_costs.
SELECT cost_month AS event_month, cost_category, cost_type,
       sum(cost_usd) AS total_cost_usd, count(*) AS po_count, count(DISTINCT vendor_name) AS vendor_count
FROM (SELECT DISTINCT * FROM procurement_costs WHERE approval_status = 'APPROVED')
GROUP BY ALL
