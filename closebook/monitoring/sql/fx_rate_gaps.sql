WITH rates AS (
    SELECT * FROM {conversion_rates}
    WHERE quote_currency IN ('ZAR', 'EGP', 'NGN', 'KES', 'ETB', 'AED', 'SAR', 'QAR')
      AND rate_date <= DATE '2025-06-30'
), calendar AS (
    SELECT quote_currency AS currency,
           unnest(generate_series(min(rate_date), DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS date
    FROM rates
    GROUP BY quote_currency
)
SELECT currency AS quote_currency, min(date) AS gap_start, max(date) AS gap_end,
       count(*)::INTEGER AS missing_days, earlier.rate AS stale_rate,
       (later.rate / earlier.rate - 1) * 100 AS drift_pct
FROM calendar
ASOF JOIN rates AS earlier ON currency = earlier.quote_currency AND date >= earlier.rate_date
ASOF LEFT JOIN rates AS later ON currency = later.quote_currency AND date <= later.rate_date
WHERE date != earlier.rate_date
GROUP BY currency, earlier.rate_date, earlier.rate, later.rate
