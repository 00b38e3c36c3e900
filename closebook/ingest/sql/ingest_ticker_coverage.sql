SELECT ticker, ticker_name,
       count(date) AS bars_fetched,
       count(bar_id) - count(date) AS bars_failed,
       count(DISTINCT delivery_id) FILTER (date IS NOT NULL) AS deliveries,
       count(DISTINCT date) AS days,
       min(date) AS first_date,
       max(date) AS last_date,
       CASE WHEN bool_or(date BETWEEN DATE '2025-06-24' AND DATE '2025-06-30') THEN 'ok'
            WHEN count(date) > 0 THEN 'no_recent_data'
            ELSE 'no_data' END AS status
FROM asset_registry LEFT JOIN {dated_bars} USING (ticker)
GROUP BY ticker, ticker_name
