WITH recent AS (
    SELECT * FROM {daily_returns} JOIN asset_registry USING (ticker)
    WHERE price_date >= DATE '2025-04-01'
)
SELECT watchlist_id, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_days,
       covar_samp(a.return_pct, b.return_pct) AS covariance,
       CASE WHEN count(DISTINCT a.return_pct) > 1 AND count(DISTINCT b.return_pct) > 1
            THEN corr(a.return_pct, b.return_pct) END AS correlation
FROM recent AS a JOIN recent AS b USING (watchlist_id, price_date)
WHERE a.ticker < b.ticker
GROUP BY ALL
