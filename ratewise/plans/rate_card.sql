-- The rate card as served, for DuckDB over rate_plans.
SELECT plan_key, plan_id, plan_name, contract_in_months,
       CAST(round(CAST(CAST(monthly_charges_dollars AS VARCHAR) AS DECIMAL(20,6)), 2) AS DECIMAL(10,2)) AS monthly_charges_dollars,
       calls_text, internet_speed_mbps, data_limit_gb, data_outside_allowance_per_mb, roam_data_charges_per_mb,
       roam_call_charges_per_min, roam_text_charges, international_call_charge_per_min, international_text_charge
FROM rate_plans
