-- Per currency and day, the good rate that was fetched first.
SELECT DISTINCT ON (quote_currency, fetch_date)
       'USD' AS base_currency, quote_currency, rate, fetch_date AS rate_date, fetched_at
FROM {payload_quotes}
WHERE reason IS NULL AND rate IS NOT NULL
ORDER BY fetched_at, payload_id
