WITH priced AS (
    SELECT ticker, price_date, coalesce(currency, 'USD') AS currency, close_price
    FROM {daily_closes} LEFT JOIN asset_registry USING (ticker)
), foreign_rates AS (
    SELECT quote_currency, rate AS quoted, rate_date FROM {conversion_rates}
    WHERE quote_currency != 'USD'
)
SELECT priced.*, CASE WHEN currency = 'USD' THEN 1 ELSE quoted END AS rate,
       rate_date AS fx_rate_date, close_price / rate AS close_usd
FROM priced ASOF LEFT JOIN foreign_rates ON currency = quote_currency AND price_date >= rate_date
