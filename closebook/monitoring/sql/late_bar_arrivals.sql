WITH arrivals AS (
    SELECT coalesce(market, 'unknown') AS market,
           (min(ingested_at)::DATE - date)::INTEGER AS delay_days
    FROM price_history LEFT JOIN asset_registry USING (ticker)
    WHERE ingested_at IS NOT NULL
    GROUP BY ticker, date, market
)
SELECT DISTINCT market, delay_days,
       count(*) OVER (PARTITION BY market, delay_days) AS bars,
       cume_dist() OVER (PARTITION BY market ORDER BY delay_days) AS cumulative_share,
       delay_days BETWEEN 0 AND 6 AS within_lookback
FROM arrivals
