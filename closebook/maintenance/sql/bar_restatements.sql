WITH feed AS (
    SELECT DISTINCT ON (ticker, date) ticker, date AS price_date, close, fetched_at
    FROM {dated_bars}
    WHERE close > 0
    ORDER BY fetched_at DESC, bar_id DESC
)
SELECT ticker, price_date, close_price AS stored_close, close AS landed_close,
       close / close_price AS ratio, fetched_at
FROM {daily_closes} JOIN feed USING (ticker, price_date)
WHERE abs(ratio - 1) > 0.001
