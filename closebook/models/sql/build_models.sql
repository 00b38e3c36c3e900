SELECT 'stg_price_history' AS model, 'staging' AS layer, 'view' AS materialized,
       count(*) AS row_count, count(DISTINCT ticker) AS series_count,
       min(price_date) AS first_date, max(price_date) AS last_date
FROM {stg_price_history}
UNION ALL
SELECT 'stg_exchange_rates', 'staging', 'view',
       count(*), count(DISTINCT (base_currency, quote_currency)), min(rate_date), max(rate_date)
FROM {stg_exchange_rates}
UNION ALL
SELECT 'mart_daily_performance', 'marts', 'table',
       count(*), count(DISTINCT ticker), min(price_date), max(price_date)
FROM {mart_daily_performance}
UNION ALL
SELECT 'mart_executive_summary', 'marts', 'table',
       count(*), count(DISTINCT ticker), min(latest_price_date), max(latest_price_date)
FROM {asset_snapshot}
UNION ALL
SELECT 'mart_currency_impact', 'marts', 'table',
       count(*), count(DISTINCT ticker), min(price_date), max(price_date)
FROM {mart_currency_impact}
