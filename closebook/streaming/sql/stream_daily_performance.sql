SELECT *, avg(close_price) OVER (series ROWS 6 PRECEDING) AS rolling_7_avg,
       stddev_samp(return_pct) OVER (series ROWS 29 PRECEDING) AS rolling_30_volatility
FROM {closes_with_returns}
WINDOW series AS (PARTITION BY ticker ORDER BY price_date)
