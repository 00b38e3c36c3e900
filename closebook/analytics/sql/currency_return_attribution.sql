WITH closes AS (
    SELECT *, date_trunc('month', price_date)::DATE AS month_start
    FROM {usd_prices_all_currencies}
    WHERE currency != 'USD'
), month_ends AS (
    SELECT DISTINCT ON (ticker, month_start) * FROM closes ORDER BY price_date DESC
)
SELECT e.ticker, e.month_start, e.currency, s.price_date AS start_date, e.price_date AS end_date,
       (e.close_price / s.close_price - 1) * 100 AS local_return_pct,
       (s.rate / e.rate - 1) * 100 AS currency_effect_pct,
       (e.close_usd / s.close_usd - 1) * 100 AS usd_return_pct
FROM month_ends AS e ASOF JOIN closes AS s ON e.ticker = s.ticker AND e.month_start > s.price_date
