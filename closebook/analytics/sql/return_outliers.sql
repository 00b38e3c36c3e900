SELECT *, stddev_samp(return_pct) OVER earlier AS prior_volatility,
       return_pct / nullif(prior_volatility, 0) AS score
FROM {daily_returns}
WINDOW earlier AS (
    PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER earlier = 30 AND prior_volatility >= 0.0001 AND abs(score) > 4
