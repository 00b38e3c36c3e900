-- The dated bars of registered tickers.
SELECT bar_id, ticker, ticker_name, date, open, high, low, close, volume, fetched_at
FROM {dated_bars} JOIN asset_registry USING (ticker)
WHERE date IS NOT NULL
