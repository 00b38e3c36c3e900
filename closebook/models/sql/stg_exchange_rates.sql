SELECT * REPLACE (rate::VARCHAR::DECIMAL(18, 6)::DOUBLE AS rate)
FROM exchange_rates
WHERE rate IS NOT NULL
