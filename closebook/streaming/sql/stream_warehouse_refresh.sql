WITH loaded_bars AS (
    SELECT * FROM price_history UNION ALL SELECT * EXCLUDE (bar_id) FROM {unstored_bars}
), loaded_rates AS (
    SELECT * FROM exchange_rates UNION ALL SELECT * FROM {unstored_rates}
)
FROM (
    WITH price_history AS (FROM loaded_bars), exchange_rates AS (FROM loaded_rates),
    daily AS (
        SELECT ticker, count(*) AS daily_rows, avg(rolling_30d_volatility) AS mean_volatility
        FROM {mart_daily_performance} GROUP BY ticker
    ), converted AS (
        SELECT ticker, count(*) AS currency_rows, avg(close_price_usd) AS mean_close_usd,
               sum(price_date - fx_rate_date)::BIGINT AS rate_age_days
        FROM {mart_currency_impact} GROUP BY ticker
    )
    SELECT ticker, latest_price_date, latest_close, return_30d_pct, volatility_30d,
           daily_rows, currency_rows, mean_volatility, mean_close_usd, rate_age_days
    FROM {asset_snapshot} JOIN daily USING (ticker) JOIN converted USING (ticker)
)
