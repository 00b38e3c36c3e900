WITH days AS (
    SELECT DISTINCT ON (ticker, price_date) * FROM {measured_bars} ORDER BY position
), periods AS (
    SELECT ticker, grain, date_trunc(grain, price_date)::DATE AS period_start,
           first(open_price ORDER BY price_date) AS open_price,
           max(high_price) AS high_price, min(low_price) AS low_price,
           last(close_price ORDER BY price_date) AS close_price,
           sum(volume)::BIGINT AS volume, count(*) AS trading_days
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM days)
    GROUP BY ALL
)
SELECT *, (close_price / nullif(lag(close_price) OVER series, 0) - 1) * 100 AS return_pct
FROM periods
WINDOW series AS (PARTITION BY ticker, grain ORDER BY period_start)
