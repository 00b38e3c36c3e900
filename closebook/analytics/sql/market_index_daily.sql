WITH days AS (
    SELECT market, price_date, count(*) AS assets,
           count(*) FILTER (return_pct > 0) AS advancers,
           count(*) FILTER (return_pct < 0) AS decliners,
           median(return_pct) AS median_return_pct
    FROM {market_returns}
    GROUP BY ALL
)
SELECT *, 100 * product(1 + median_return_pct / 100) OVER (PARTITION BY market ORDER BY price_date)
              AS index_level
FROM days
