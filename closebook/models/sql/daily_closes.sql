-- One positive close per ticker and date: the one loaded first.
SELECT DISTINCT ON (ticker, price_date) ticker, price_date, close_price
FROM {stg_price_history}
WHERE close_price > 0
ORDER BY ingested_at, close_price
