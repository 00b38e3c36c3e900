-- One positive staged rate per dollar, currency and date.
SELECT DISTINCT ON (quote_currency, rate_date) quote_currency, rate, rate_date
FROM {stg_exchange_rates}
WHERE base_currency = 'USD' AND rate > 0
ORDER BY ingested_at, rate
