-- The daily mart, with each bar's position in its ticker's order.
-- The volatility is first cleared of floating-point noise, so that a true half goes up.
-- Adding 0 turns a negative zero into a plain one.
WITH numbered AS (
    SELECT *, round(close_price * 1e4) AS ticks,
           row_number() OVER (
               PARTITION BY ticker
               ORDER BY price_date, ingested_at, close_price, open_price, high_price, low_price,
                        volume, ticker_name
           ) AS position
    FROM {stg_price_history}
), changes AS (
    SELECT bar.*, earlier.close_price AS prev_close_price,
           round((bar.ticks - earlier.ticks) * 1e6 / nullif(earlier.ticks, 0)) / 1e4 + 0
               AS daily_return_pct
    FROM numbered AS bar
    LEFT JOIN numbered AS earlier
           ON earlier.ticker = bar.ticker AND earlier.position = bar.position - 1
)
SELECT * EXCLUDE (ingested_at),
       round(avg(ticks) OVER (series ROWS 6 PRECEDING)) / 1e4 AS rolling_7d_avg_price,
       round(round(stddev_samp(daily_return_pct) OVER (series ROWS 29 PRECEDING) * 1e4, 7)) / 1e4
           AS rolling_30d_volatility
FROM changes
WINDOW series AS (PARTITION BY ticker ORDER BY position)
