-- Six conformed finance KPIs in long form, for DuckDB over rate_plans, subscribers, usage_events,
-- erp_accounts, erp_orders and procurement_costs.
WITH attribution AS (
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
    ), dims AS (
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
    ), erp AS (
        SELECT customer_id, order_month AS event_month, sum(recognized_revenue_usd) AS recognized,
               coalesce(sum(recognized_revenue_usd) FILTER (WHERE collection_status = 'COLLECTED'), 0.0) AS collected,
               coalesce(sum(recognized_revenue_usd) FILTER (WHERE collection_status = 'OVERDUE'), 0.0) AS overdue
        FROM (SELECT DISTINCT * FROM erp_orders) GROUP BY ALL
    )
    SELECT i.customer_id, i.event_month, i.plan_name, d.account_type, d.erp_segment, d.credit_rating,
           i.total_charges AS billed_total_usd, i.monthly_charges AS billed_base_usd,
           CAST(i.roaming_data_charges + i.roaming_call_charges + i.roaming_text_charges AS DECIMAL(18,2)) AS billed_roaming_usd,
           CAST(i.international_call_charges + i.international_text_charges AS DECIMAL(18,2)) AS billed_intl_usd,
           coalesce(e.recognized, 0.0) AS erp_recognized_revenue_usd,
           coalesce(e.collected, 0.0) AS erp_collected_revenue_usd,
           coalesce(e.overdue, 0.0) AS erp_overdue_revenue_usd,
           e.customer_id IS NOT NULL AS has_erp_match,
           CASE WHEN e.customer_id IS NOT NULL THEN CAST(i.total_charges AS DOUBLE) - coalesce(e.recognized, 0.0) ELSE 0.0 END
               AS revenue_variance_usd,
           CASE WHEN coalesce(e.recognized, 0.0) > 0
                THEN (CAST(i.total_charges AS DOUBLE) - e.recognized) / e.recognized * 100.0 END AS revenue_variance_pct
    FROM inv i LEFT JOIN dims d USING (customer_id) LEFT JOIN erp e USING (customer_id, event_month)
), procurement AS (
    SELECT cost_month AS event_month, cost_category, cost_type,
           sum(cost_usd) AS total_cost_usd, count(*) AS po_count, count(DISTINCT vendor_name) AS vendor_count
    FROM (SELECT DISTINCT * FROM procurement_costs WHERE approval_status = 'APPROVED')
    GROUP BY ALL
), dims AS (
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
), opex AS (
    SELECT event_month, sum(total_cost_usd) AS opex FROM procurement WHERE cost_type = 'OPEX' GROUP BY event_month
), monthly AS (
    SELECT a.event_month, CAST(sum(billed_total_usd) AS DOUBLE) AS billed, count(DISTINCT customer_id) AS customers,
           sum(erp_collected_revenue_usd) AS collected, CAST(sum(billed_roaming_usd) AS DOUBLE) AS roaming,
           CAST(sum(billed_intl_usd) AS DOUBLE) AS intl
    FROM attribution a GROUP BY a.event_month
), joined AS (
    SELECT m.*, o.opex FROM monthly m LEFT JOIN opex o USING (event_month)
)
SELECT event_month, 'ARPU_MONTHLY' AS kpi_code, CASE WHEN customers <> 0 THEN billed / customers END AS kpi_value,
       'USD' AS unit FROM joined
UNION ALL SELECT event_month, 'COLLECTION_RATE', CASE WHEN billed <> 0 THEN collected / billed * 100.0 END, 'PCT'
FROM joined
UNION ALL SELECT event_month, 'OPEX_RATIO', CASE WHEN billed <> 0 THEN opex / billed * 100.0 END, 'PCT' FROM joined
UNION ALL SELECT event_month, 'ROAMING_REV_PCT', CASE WHEN billed <> 0 THEN roaming / billed * 100.0 END, 'PCT'
FROM joined
UNION ALL SELECT event_month, 'INTL_REV_PCT', CASE WHEN billed <> 0 THEN intl / billed * 100.0 END, 'PCT' FROM joined
UNION ALL SELECT NULL, 'OVERDUE_AR_RATIO',
       CASE WHEN sum(ar_balance_usd) <> 0 THEN sum(overdue_balance_usd) / sum(ar_balance_usd) * 100.0 END, 'PCT'
FROM dims
