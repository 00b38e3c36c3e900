-- The trailing volatility at the forecast's cut-off, and the volatility that followed.
WITH spans AS (
    SELECT ticker,
           list(return_pct ORDER BY price_date DESC)
               FILTER (price_date < DATE '2025-05-15') AS earlier,
           list(return_pct)
               FILTER (price_date BETWEEN DATE '2025-05-15' AND DATE '2025-06-13') AS later
    FROM {daily_returns}
    GROUP BY ticker
)
SELECT ticker, list_stddev_samp(earlier[:30]) AS baseline, list_stddev_samp(later) AS actual
FROM spans
WHERE len(earlier) >= 30 AND len(later) >= 10
