WITH priced AS (
    SELECT bar_id, ticker, date AS price_date, coalesce(currency, 'USD') AS currency, close
    FROM {ingest_price_bars} JOIN asset_registry USING (ticker)
    WHERE close IS NOT NULL
), foreign_rates AS (
    SELECT quote_currency, rate AS quoted, rate_date FROM {conversion_rates}
    WHERE quote_currency != 'USD'
)
SELECT priced.*, CASE WHEN currency = 'USD' THEN 1 ELSE quoted END AS rate,
       rate_date AS fx_rate_date, close / rate AS close_usd
FROM priced ASOF LEFT JOIN foreign_rates ON currency = quote_currency AND price_date >= rate_date
