-- The executive summary without its generation time.
WITH bars AS {measured_bars},
newest AS (SELECT DISTINCT ON (ticker) * FROM bars ORDER BY position DESC),
anchored AS (
    SELECT *,
           (SELECT arg_max(ticks, position) FROM bars
            WHERE ticker = n.ticker AND price_date <= n.price_date - 7) AS week_ago,
           (SELECT arg_max(ticks, position) FROM bars
            WHERE ticker = n.ticker AND price_date <= n.price_date - 30) AS month_ago
    FROM newest AS n
)
SELECT ticker, anchored.ticker_name,
       coalesce(currency, 'USD') AS price_currency,
       price_date AS latest_price_date,
       close_price AS latest_close,
       round(round(daily_return_pct * 1e4) / 100) / 100 + 0 AS return_1d_pct,
       round((ticks - week_ago) * 1e4 / nullif(week_ago, 0)) / 100 + 0 AS return_7d_pct,
       round((ticks - month_ago) * 1e4 / nullif(month_ago, 0)) / 100 + 0 AS return_30d_pct,
       rolling_7d_avg_price,
       rolling_30d_volatility AS volatility_30d
FROM anchored LEFT JOIN asset_registry USING (ticker)
