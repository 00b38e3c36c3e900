SELECT model, series, key_date, count(*) AS row_count, count(DISTINCT amount) AS distinct_values
FROM (
    SELECT 'stg_price_history', ticker, price_date, close_price FROM {stg_price_history}
    UNION ALL
    SELECT 'stg_exchange_rates', base_currency || '/' || quote_currency, rate_date, rate
    FROM {stg_exchange_rates}
) AS staged (model, series, key_date, amount)
GROUP BY ALL
HAVING count(*) > 1
