-- Compute-unit records of 2024-01-01 to 2026-12-31 loaded into an empty target on 2027-01-01, for
-- DuckDB over platform_usage.
SELECT DISTINCT ON (record_id) record_id, workspace_id, CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS usage_date,
       usage_start_time, usage_end_time, sku_name, usage_quantity, usage_unit, billing_origin_product,
       usage_metadata.job_id AS job_id, usage_metadata.cluster_id AS cluster_id,
       usage_metadata.endpoint_name AS endpoint_name, usage_metadata.warehouse_id AS warehouse_id, usage_type,
       TIMESTAMP '2027-01-01 00:00:00' AS ingested_at
FROM platform_usage
WHERE usage_start_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND usage_start_time < TIMESTAMPTZ '2027-01-01 00:00:00+00'
