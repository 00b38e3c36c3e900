SELECT payload_id, 'USD' AS base_currency, quote_currency, rate, fetch_date AS rate_date
FROM {payload_quotes}
WHERE reason IS NULL AND rate IS NOT NULL
