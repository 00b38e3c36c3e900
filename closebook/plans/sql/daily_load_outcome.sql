-- What the daily load logs, apart from ids, times and messages.
SELECT 'prices' AS source, count(*) AS records_loaded, 'success' AS status
FROM {unstored_bars}
WHERE date BETWEEN DATE '2025-06-24' AND DATE '2025-06-30'
UNION ALL
SELECT 'fx', count(*),
       CASE WHEN DATE '2025-06-30' IN (SELECT fetch_date FROM {payload_quotes} WHERE reason IS NULL)
            THEN 'success' ELSE 'error' END
FROM {unstored_rates}
WHERE rate_date = DATE '2025-06-30'
