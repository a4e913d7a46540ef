-- Daily dollars per unit of each currency, for DuckDB over fx_rates.
WITH quotes AS (
    SELECT rate_date,
           CASE WHEN from_currency = 'USD' THEN to_currency ELSE from_currency END AS currency,
           CASE WHEN from_currency = 'USD' THEN 1.0 / exchange_rate ELSE exchange_rate END AS usd_per_unit,
           rate_source, from_currency = 'USD' AS from_usd, ingested_at, exchange_rate
    FROM (SELECT DISTINCT * FROM fx_rates)
    WHERE exchange_rate <> 0 AND (from_currency = 'USD') <> (to_currency = 'USD')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY rate_date, currency
                                 ORDER BY from_usd DESC, ingested_at DESC, exchange_rate DESC, rate_source DESC) AS rn
    FROM quotes
)
SELECT rate_date, currency, usd_per_unit, 1.0 / usd_per_unit AS units_per_usd, rate_source FROM ranked WHERE rn = 1
