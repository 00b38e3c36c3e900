WITH recent AS (
    SELECT ticker, ticker_name, price_date, daily_return_pct AS r
    FROM {mart_daily_performance}
    WHERE price_date >= DATE '2025-04-01' AND r IS NOT NULL
)
SELECT x.ticker_name AS asset,
       CASE WHEN count(DISTINCT x.r) > 1 AND count(DISTINCT y.r) > 1
            THEN round(corr(x.r, y.r), 3) + 0 END AS correlation
FROM recent AS x JOIN recent AS y USING (price_date)
WHERE x.ticker != 'SPY' AND y.ticker = 'SPY'
GROUP BY asset
