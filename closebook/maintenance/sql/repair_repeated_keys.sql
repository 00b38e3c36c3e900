SELECT DISTINCT ON (ticker, date) *, count(*) OVER (PARTITION BY ticker, date) - 1 AS removed_rows
FROM price_history
ORDER BY coalesce(close IS NOT NULL AND volume > 0, false) DESC,
         ingested_at, close, open, high, low, volume, ticker_name
