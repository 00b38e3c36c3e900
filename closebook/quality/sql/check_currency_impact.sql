WITH aged AS (
    SELECT *, CASE WHEN original_currency = 'ZAR' THEN price_date - fx_rate_date END AS age,
           count(*) OVER (PARTITION BY ticker, price_date) AS copies
    FROM {mart_currency_impact}
)
SELECT original_currency, date_trunc('month', price_date)::DATE AS month_start,
       count(*) AS row_count,
       count(*) - count(close_price_usd) AS unconverted,
       count(*) FILTER (age > 7) AS stale,
       max(age)::INTEGER AS max_rate_age,
       count(DISTINCT (ticker, price_date)) FILTER (copies > 1) AS repeated_keys,
       unconverted = 0 AND stale = 0 AND repeated_keys = 0 AS passed
FROM aged
GROUP BY original_currency, month_start
