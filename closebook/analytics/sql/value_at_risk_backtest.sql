WITH numbered AS (
    SELECT ticker, price_date, return_pct,
           row_number() OVER (PARTITION BY ticker ORDER BY price_date) AS n
    FROM {daily_returns}
), tails AS (
    SELECT ticker, today.price_date, today.return_pct, min(earlier.return_pct, 5) AS worst
    FROM numbered AS today JOIN numbered AS earlier USING (ticker)
    WHERE today.n > 100 AND today.n - earlier.n BETWEEN 1 AND 100
    GROUP BY ALL
), judged AS (
    SELECT ticker, price_date, return_pct, 0 - list_max(worst) AS value_at_risk,
           0 - list_avg(worst) AS expected_shortfall, -return_pct - value_at_risk > 1e-6 AS breach
    FROM tails
)
SELECT *, avg(breach::INTEGER) OVER (PARTITION BY ticker ORDER BY price_date) AS breach_rate
FROM judged
