WITH paired AS {benchmark_pairs},
lines AS (
    SELECT ticker, count(*) AS pairs,
           regr_intercept(return_pct, benchmark_pct) AS alpha,
           regr_slope(return_pct, benchmark_pct) AS beta,
           CASE WHEN count(DISTINCT return_pct) > 1 THEN corr(return_pct, benchmark_pct) ** 2 END
               AS r_squared
    FROM paired
    GROUP BY ticker
    HAVING pairs >= 3 AND count(DISTINCT benchmark_pct) > 1
)
SELECT lines.*,
       sqrt(sum((return_pct - alpha - beta * benchmark_pct) ** 2) / (pairs - 2))
           AS residual_volatility
FROM lines JOIN paired USING (ticker)
GROUP BY ticker, pairs, alpha, beta, r_squared
