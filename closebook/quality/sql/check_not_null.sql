WITH filled AS (
    SELECT 'price_history' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM price_history
    UNION ALL BY NAME
    SELECT 'exchange_rates' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM exchange_rates
    UNION ALL BY NAME
    SELECT 'ingestion_log' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM ingestion_log
)
SELECT table_name, column_name, row_count, row_count - present AS null_count,
       column_name IN ('ticker', 'date', 'base_currency', 'quote_currency', 'rate', 'rate_date',
                       'run_id') AS required,
       NOT (required AND null_count > 0) AS passed
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present
)
