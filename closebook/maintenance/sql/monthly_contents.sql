-- What each month of the compacted table must hold.
SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT ticker) AS tickers, count(DISTINCT (ticker, date)) AS bar_keys,
       max(ingested_at) AS last_ingested_at
FROM price_history
GROUP BY month_start
