SELECT ticker, ticker_name, min(price_date) AS first_date, max(price_date) AS last_date,
       count(*) AS bars
FROM {stg_price_history}
GROUP BY ticker, ticker_name
QUALIFY count(*) OVER (PARTITION BY ticker) > 1
