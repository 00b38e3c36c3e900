WITH falls AS (
    SELECT *, max(close_price) OVER (PARTITION BY ticker ORDER BY price_date) AS peak,
           (peak - close_price) / peak * 100 AS fall
    FROM {daily_closes}
), worst AS (
    SELECT DISTINCT ON (ticker) * FROM falls ORDER BY fall DESC, price_date
)
SELECT ticker, fall AS max_drawdown_pct,
       (SELECT min(price_date) FROM falls
        WHERE ticker = w.ticker AND w.fall > 0 AND close_price = w.peak) AS peak_date,
       CASE WHEN fall > 0 THEN price_date END AS trough_date,
       (SELECT min(price_date) FROM falls
        WHERE ticker = w.ticker AND w.fall > 0 AND close_price >= w.peak
          AND price_date > w.price_date) AS recovery_date,
       (SELECT arg_max(fall, price_date) FROM falls WHERE ticker = w.ticker) AS current_drawdown_pct
FROM worst AS w
