SELECT *, count(*) AS row_count
FROM (
    SELECT 'asset_registry', 'ticker_name', ticker_name FROM asset_registry
    UNION ALL SELECT 'price_bars', 'bar_id', bar_id::VARCHAR FROM price_bars
    UNION ALL SELECT 'fx_payloads', 'payload_id', payload_id::VARCHAR FROM fx_payloads
    UNION ALL SELECT 'ingestion_log', 'run_id', run_id FROM ingestion_log
) AS identifiers (table_name, column_name, repeated_value)
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
