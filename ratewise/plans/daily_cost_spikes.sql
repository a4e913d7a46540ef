-- Daily compute units against the mean of the seven preceding days, 2024-01-01 to 2026-12-31,
-- for DuckDB over platform_usage and list_prices.
WITH cost AS (
    WITH usage AS (
        SELECT DISTINCT ON (record_id) record_id, CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS usage_date,
               sku_name, usage_type, usage_metadata.job_id AS job_id, usage_metadata.warehouse_id AS warehouse_id,
               usage_metadata.endpoint_name AS endpoint_name, usage_quantity
        FROM platform_usage
    ), daily AS (
        SELECT usage_date, sku_name, usage_type, job_id, warehouse_id, endpoint_name, sum(usage_quantity) AS units
        FROM usage GROUP BY ALL
    ), priced AS (
        SELECT d.sku_name, d.usage_date,
               max_by(p.pricing."default", (p.price_start_time, p.pricing."default")) AS price
        FROM (SELECT DISTINCT sku_name, usage_date FROM daily) d
        JOIN list_prices p
          ON p.sku_name = d.sku_name AND p.pricing."default" IS NOT NULL
         AND p.price_start_time <= (CAST(d.usage_date AS TIMESTAMP) AT TIME ZONE 'UTC')
         AND (p.price_end_time IS NULL OR (CAST(d.usage_date AS TIMESTAMP) AT TIME ZONE 'UTC') < p.price_end_time)
        GROUP BY ALL
    )
    SELECT d.usage_date, d.sku_name, d.usage_type, d.job_id, d.warehouse_id, d.endpoint_name, d.units,
           p.price AS list_price_per_unit, coalesce(d.units * p.price, 0.0) AS estimated_cost_usd
    FROM daily d LEFT JOIN priced p USING (sku_name, usage_date)
), days AS (
    SELECT CAST(d AS DATE) AS kpi_date FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
), totals AS (
    SELECT usage_date AS kpi_date, sum(units) AS total_units, sum(estimated_cost_usd) AS total_cost_usd
    FROM cost GROUP BY usage_date
), spine AS (
    SELECT d.kpi_date, t.total_units, t.total_cost_usd,
           avg(t.total_units) OVER (ORDER BY d.kpi_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS avg_prior_7d
    FROM days d LEFT JOIN totals t USING (kpi_date)
), pct AS (
    SELECT *, CASE WHEN avg_prior_7d > 0 THEN
                round(CAST((total_units - avg_prior_7d) / avg_prior_7d * 100.0 AS DECIMAL(38,12)), 1)::DOUBLE END
              AS units_vs_prior_7d_pct
    FROM spine
)
SELECT kpi_date, total_units, total_cost_usd, avg_prior_7d, units_vs_prior_7d_pct,
       coalesce(units_vs_prior_7d_pct > 50, false) AS cost_anomaly_flag
FROM pct
