WITH revised AS (
    SELECT DISTINCT ON (ticker, date) *
    FROM {ingest_price_bars}
    WHERE close > 0 AND volume >= 1
    ORDER BY fetched_at DESC, bar_id DESC
)
SELECT ticker, ticker_name, date AS latest_price_date, close AS latest_close,
       lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
       (close / prev_close - 1) * 100 AS return_1d_pct, fetched_at
FROM revised
QUALIFY date = max(date) OVER (PARTITION BY ticker)
