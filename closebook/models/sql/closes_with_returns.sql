-- The daily closes, each with its unrounded return; null for a ticker's first.
SELECT *, (close_price - lag(close_price) OVER series) / lag(close_price) OVER series * 100
              AS return_pct
FROM {daily_closes}
WINDOW series AS (PARTITION BY ticker ORDER BY price_date)
