-- The rate card in the domain-neutral catalog shape, for DuckDB over rate_plans.
SELECT plan_key, plan_id, plan_name, monthly_charges_dollars AS monthly_fee, 'data_limit_gb' AS feature_1_label,
       data_limit_gb AS feature_1_value, 'internet_speed_mbps' AS feature_2_label, internet_speed_mbps AS feature_2_value,
       data_outside_allowance_per_mb AS overage_rate, roam_data_charges_per_mb AS premium_rate_1,
       international_call_charge_per_min AS premium_rate_2
FROM rate_plans
