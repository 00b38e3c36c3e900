-- What the daily load warns of, apart from its run ids.
WITH warnings AS (
    SELECT 'prices' AS source, ticker AS subject, 'no_data' AS reason, 0 AS records
    FROM asset_registry
    WHERE ticker NOT IN (
        SELECT ticker FROM {ingest_price_bars}
        WHERE date BETWEEN DATE '2025-06-24' AND DATE '2025-06-30'
    )
    UNION ALL
    SELECT 'prices', CASE WHEN reason = 'bad_date' THEN ticker ELSE '*' END, reason, count(*)
    FROM {ingest_bar_rejects} GROUP BY ALL
    UNION ALL
    SELECT 'fx', quote_currency, reason, count(*)
    FROM {ingest_fx_rejects} WHERE fetch_date = DATE '2025-06-30' GROUP BY ALL
)
SELECT warnings.*, status, records_loaded FROM warnings JOIN {daily_load_outcome} USING (source)
