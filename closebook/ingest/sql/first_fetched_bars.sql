-- Per ticker and date, the valid bar that was fetched first.
SELECT DISTINCT ON (ticker, date) *
FROM {ingest_price_bars}
ORDER BY fetched_at, bar_id
