WITH viewed AS (
    SELECT *, unnest(['ZAR', 'EGP', 'NGN', 'KES', 'ETB', 'AED', 'SAR', 'QAR']) AS home_currency
    FROM {usd_prices_all_currencies}
), valued AS (
    SELECT ticker, home_currency, price_date,
           if(currency = home_currency, close_price, close_usd * home.rate) AS worth
    FROM viewed
    ASOF LEFT JOIN {conversion_rates} AS home
                ON home_currency = quote_currency AND price_date >= rate_date
), newest AS (
    SELECT DISTINCT ON (ticker, home_currency) * FROM valued ORDER BY price_date DESC
)
SELECT n.ticker, n.home_currency, n.price_date AS latest_price_date, n.worth AS home_close,
       (n.worth / a.worth - 1) * 100 AS return_30d_pct
FROM newest AS n
ASOF LEFT JOIN valued AS a
            ON n.ticker = a.ticker AND n.home_currency = a.home_currency
           AND n.price_date - 30 >= a.price_date
