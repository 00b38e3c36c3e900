SELECT ticker, price_date, return_pct,
       sqrt(list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square))
           AS ewma_volatility
FROM (
    SELECT *, list(return_pct ** 2) OVER (PARTITION BY ticker ORDER BY price_date) AS squares
    FROM {daily_returns}
)
