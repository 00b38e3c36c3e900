WITH prices AS {stg_price_history},
rates AS {stg_exchange_rates},
performance AS {mart_daily_performance},
summary AS {asset_snapshot},
nulls AS (
    SELECT 'stg_price_history' AS model,
           count(*) - count(COLUMNS(['ticker', 'price_date', 'close_price', 'ticker_name']))
    FROM prices
    UNION ALL BY NAME
    SELECT 'stg_exchange_rates' AS model,
           count(*) - count(COLUMNS(['base_currency', 'quote_currency', 'rate', 'rate_date']))
    FROM rates
    UNION ALL BY NAME
    SELECT 'mart_daily_performance' AS model,
           count(*) - count(COLUMNS(['ticker', 'price_date', 'close_price']))
    FROM performance
    UNION ALL BY NAME
    SELECT 'mart_executive_summary' AS model,
           count(*) - count(COLUMNS(['ticker', 'ticker_name', 'latest_close', 'latest_price_date']))
    FROM summary
), checks AS (
    SELECT model, 'not_null' AS check_name, column_names, failures
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (model)) INTO NAME column_names VALUE failures)
    UNION ALL
    SELECT 'stg_price_history', 'unique_combination', 'ticker,price_date', count(*)
    FROM (SELECT 1 FROM prices GROUP BY ticker, price_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_exchange_rates', 'unique_combination', 'base_currency,quote_currency,rate_date',
           count(*)
    FROM (SELECT 1 FROM rates GROUP BY base_currency, quote_currency, rate_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'mart_daily_performance', 'unique_combination', 'ticker,price_date', count(*)
    FROM (SELECT 1 FROM performance GROUP BY ticker, price_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'mart_executive_summary', 'unique', 'ticker', count(*)
    FROM (SELECT 1 FROM summary GROUP BY ticker HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM checks
