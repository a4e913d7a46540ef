-- Every subscriber with its latest ERP account and defaults, for DuckDB over subscribers, erp_accounts.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC, erp_account_id DESC) AS rn
        FROM erp_accounts
    ) WHERE rn = 1
)
SELECT s.customer_id, s.plan, s.contract_start_dt,
       coalesce(a.erp_account_id, 'ACC-UNKNOWN-' || CAST(s.customer_id AS VARCHAR)) AS erp_account_id,
       coalesce(a.account_type, 'UNKNOWN') AS account_type,
       coalesce(a.credit_rating, 'UNRATED') AS credit_rating,
       coalesce(a.payment_terms_days, 30) AS payment_terms_days,
       coalesce(a.account_status, 'ACTIVE') AS account_status,
       coalesce(a.ar_balance_usd, 0.0) AS ar_balance_usd,
       coalesce(a.overdue_balance_usd, 0.0) AS overdue_balance_usd,
       coalesce(a.lifetime_value_usd, 0.0) AS lifetime_value_usd,
       coalesce(a.erp_region, 'UNKNOWN') AS erp_region,
       coalesce(a.erp_segment, 'UNKNOWN') AS erp_segment,
       coalesce(a.erp_source_system, 'UNKNOWN') AS erp_source_system
FROM subscribers s LEFT JOIN latest a USING (customer_id)
