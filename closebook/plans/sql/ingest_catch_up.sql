WITH run_dates AS (
    SELECT fetched_at::DATE AS run_date FROM price_bars UNION SELECT fetch_date FROM fx_payloads
), first_offers AS (
    SELECT min(fetched_at)::DATE AS offered_on
    FROM {ingest_price_bars} ANTI JOIN price_history USING (ticker, date)
    WHERE fetched_at::DATE - date BETWEEN 0 AND 6
    GROUP BY ticker, date
), new_rates AS {unstored_rates}
SELECT run_date, 'prices' AS source, 'success' AS status,
       (SELECT count(*) FROM first_offers WHERE offered_on = run_date) AS records_loaded
FROM run_dates
UNION ALL
SELECT run_date, 'fx',
       CASE WHEN run_date IN (SELECT fetch_date FROM {payload_quotes} WHERE reason IS NULL)
            THEN 'success' ELSE 'error' END,
       (SELECT count(*) FROM new_rates WHERE rate_date = run_date)
FROM run_dates
