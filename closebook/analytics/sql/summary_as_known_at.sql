WITH cutoffs AS (
    SELECT unnest(generate_series(DATE '2024-07-01', DATE '2025-07-01', INTERVAL 1 MONTH))::DATE
               AS cutoff_date
), known AS (
    SELECT DISTINCT ON (cutoff_date, ticker, price_date) *
    FROM {stg_price_history} JOIN cutoffs ON ingested_at < cutoff_date
    WHERE close_price > 0
    ORDER BY ingested_at, close_price
), aged AS (
    SELECT *, max(price_date) OVER (PARTITION BY cutoff_date, ticker) - price_date AS age FROM known
)
SELECT cutoff_date, ticker, max(price_date) AS latest_price_date,
       arg_min(close_price, age) AS latest_close,
       (latest_close / arg_min(close_price, age) FILTER (age >= 7) - 1) * 100 AS return_7d_pct,
       (latest_close / arg_min(close_price, age) FILTER (age >= 30) - 1) * 100 AS return_30d_pct
FROM aged
GROUP BY cutoff_date, ticker
