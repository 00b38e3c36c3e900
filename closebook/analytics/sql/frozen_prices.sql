WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY price_date)
              - row_number() OVER (PARTITION BY ticker, close_price ORDER BY price_date) AS island
    FROM {daily_closes}
)
SELECT ticker, close_price, min(price_date) AS first_date, max(price_date) AS last_date,
       count(*) AS closes
FROM islands
GROUP BY ticker, close_price, island
HAVING closes >= 5
