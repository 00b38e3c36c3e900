WITH wanted AS (
    SELECT DISTINCT price_date,
           unnest(['ZAR', 'EGP', 'NGN', 'KES', 'ETB', 'AED', 'SAR', 'QAR']) AS quote_currency
    FROM {stg_price_history}
)
SELECT wanted.*, rate, rate_date AS fx_rate_date, (price_date - rate_date)::INTEGER AS age_days
FROM wanted
ASOF LEFT JOIN {dollar_rates} AS r
            ON wanted.quote_currency = r.quote_currency AND price_date >= rate_date
