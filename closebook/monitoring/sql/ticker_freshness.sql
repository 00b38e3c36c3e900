SELECT ticker, max(price_date) AS last_price_date, max(ingested_at) AS last_ingested_at,
       (DATE '2025-06-30' - last_price_date)::INTEGER AS days_behind,
       CASE WHEN count(charted) = 0 THEN 'unregistered'
            WHEN last_price_date IS NULL THEN 'never_loaded'
            WHEN days_behind >= 7 THEN 'stale'
            ELSE 'fresh' END AS status
FROM asset_registry FULL JOIN {stg_price_history} USING (ticker)
GROUP BY ticker
