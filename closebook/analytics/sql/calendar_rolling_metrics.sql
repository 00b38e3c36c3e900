SELECT ticker, price_date,
       avg(close_price) OVER (series RANGE INTERVAL 6 DAYS PRECEDING) AS avg_7_days,
       count(return_pct) OVER (series RANGE INTERVAL 29 DAYS PRECEDING) AS returns_in_30_days,
       stddev_samp(return_pct) OVER (series RANGE INTERVAL 29 DAYS PRECEDING) AS volatility_30_days,
       CASE WHEN lag(price_date, 29) OVER series IS NOT NULL
            THEN stddev_samp(return_pct) OVER (series ROWS 29 PRECEDING) END AS volatility_30_rows
FROM {closes_with_returns}
WINDOW series AS (PARTITION BY ticker ORDER BY price_date)
