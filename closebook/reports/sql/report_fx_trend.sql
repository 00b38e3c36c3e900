SELECT rate_date, quote_currency AS currency, rate AS usd_rate
FROM {stg_exchange_rates}
WHERE rate_date >= DATE '2025-05-31'
