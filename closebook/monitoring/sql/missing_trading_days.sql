WITH stored AS (
    SELECT DISTINCT ticker, market, date, true AS present
    FROM price_history JOIN asset_registry USING (ticker)
    WHERE market IS NOT NULL
), spans AS (
    SELECT ticker, market,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM stored
    GROUP BY ticker, market
), trading_days AS (
    SELECT * FROM spans LEFT JOIN stored USING (ticker, market, date)
    WINDOW market_day AS (PARTITION BY market, date)
    QUALIFY 2 * count(present) OVER market_day > count(*) OVER market_day
), numbered AS (
    SELECT *, count(present) OVER (PARTITION BY ticker ORDER BY date) AS bars_so_far
    FROM trading_days
)
SELECT ticker, market, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM numbered
WHERE present IS NULL
GROUP BY ticker, market, bars_so_far
