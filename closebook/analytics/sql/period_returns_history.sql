WITH closes AS {daily_closes}
SELECT c.*,
       w.price_date AS anchor_7d_date, (c.close_price / w.close_price - 1) * 100 AS return_7d_pct,
       m.price_date AS anchor_30d_date, (c.close_price / m.close_price - 1) * 100 AS return_30d_pct
FROM closes AS c
ASOF LEFT JOIN closes AS w ON c.ticker = w.ticker AND c.price_date - 7 >= w.price_date
ASOF LEFT JOIN closes AS m ON c.ticker = m.ticker AND c.price_date - 30 >= m.price_date
