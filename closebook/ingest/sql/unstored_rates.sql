-- The first-fetched rates whose key the raw table lacks.
SELECT *
FROM {first_fetched_rates} ANTI JOIN exchange_rates USING (base_currency, quote_currency, rate_date)
