WITH rand AS (SELECT * FROM {dollar_rates} WHERE quote_currency = 'ZAR')
SELECT ticker, bar.ticker_name, price_date,
       coalesce(currency, 'USD') AS original_currency,
       close_price AS original_close,
       CASE original_currency
            WHEN 'USD' THEN close_price
            WHEN 'ZAR'
                THEN round(round(close_price * 1e4) * 1e6 / nullif(round(rate * 1e6), 0)) / 1e4
       END AS close_price_usd,
       rate AS zar_rate,
       rate_date AS fx_rate_date
FROM {stg_price_history} AS bar
LEFT JOIN asset_registry USING (ticker)
ASOF LEFT JOIN rand ON price_date >= rate_date
