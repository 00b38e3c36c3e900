WITH changes AS (
    SELECT quote_currency, rate_date, rate,
           lag(rate) OVER (PARTITION BY quote_currency ORDER BY rate_date) AS prev_rate,
           (rate / prev_rate - 1) * 100 AS change_pct
    FROM {conversion_rates}
)
SELECT *, avg(rate) OVER (series ROWS 6 PRECEDING) AS rolling_7_avg,
       stddev_samp(change_pct) OVER (series ROWS 29 PRECEDING) AS rolling_30_volatility
FROM changes
WINDOW series AS (PARTITION BY quote_currency ORDER BY rate_date)
