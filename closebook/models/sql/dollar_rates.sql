-- One staged rate per dollar, currency and date, zero included.
SELECT DISTINCT ON (quote_currency, rate_date) quote_currency, rate, rate_date
FROM {stg_exchange_rates}
WHERE base_currency = 'USD'
ORDER BY ingested_at, rate
