-- The true counts behind the estimates of landed tickers and keys.
WITH landed AS (
    SELECT b.ticker, date, b.fetched_at::DATE AS fetch_day, unnest(['day', 'week', 'all']) AS grain
    FROM price_bars AS b JOIN {dated_bars} USING (bar_id)
    WHERE b.ticker IS NOT NULL AND date IS NOT NULL
)
SELECT grain,
       CASE grain WHEN 'day' THEN fetch_day
                  WHEN 'week' THEN date_trunc('week', fetch_day)::DATE
                  ELSE (SELECT min(fetch_day) FROM landed) END AS period_start,
       count(*) AS row_count, count(DISTINCT ticker) AS tickers,
       count(DISTINCT (ticker, date)) AS bar_keys
FROM landed
GROUP BY grain, period_start
