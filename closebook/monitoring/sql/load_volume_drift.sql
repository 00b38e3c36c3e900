WITH days AS (
    SELECT watchlist_id, source, run_date, sum(records_loaded)::BIGINT AS records
    FROM {dated_runs}
    WHERE status = 'success' AND records_loaded IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, count(e.records) AS baseline_days, avg(e.records) AS baseline,
       CASE WHEN baseline_days < 2 THEN 'unknown'
            WHEN 2 * d.records < baseline THEN 'low'
            WHEN d.records > 2 * baseline THEN 'high'
            ELSE 'normal' END AS verdict
FROM days AS d
LEFT JOIN days AS e
       ON e.watchlist_id IS NOT DISTINCT FROM d.watchlist_id AND e.source = d.source
      AND d.run_date - e.run_date IN (7, 14, 21, 28)
GROUP BY d.watchlist_id, d.source, d.run_date, d.records
