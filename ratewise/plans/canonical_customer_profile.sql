-- Subscribers in the domain-neutral customer shape, for DuckDB over subscribers.
SELECT customer_id, customer_name, CAST(phone_number AS VARCHAR) AS account_identifier,
       CAST(device_id AS VARCHAR) AS product_identifier, plan AS plan_key, contract_start_dt AS start_date
FROM subscribers
