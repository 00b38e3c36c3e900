WITH loaded_bars AS (
    SELECT * FROM price_history
    UNION ALL
    SELECT * EXCLUDE (bar_id) FROM {unstored_bars}
    WHERE date BETWEEN DATE '2025-06-24' AND DATE '2025-06-30'
), loaded_rates AS (
    SELECT * FROM exchange_rates
    UNION ALL
    SELECT * FROM {unstored_rates} WHERE rate_date = DATE '2025-06-30'
)
FROM (
    WITH price_history AS (FROM loaded_bars), exchange_rates AS (FROM loaded_rates)
    SELECT *, (SELECT count(*) FROM {quality_gate} WHERE NOT passed) AS checks_failed
    FROM {asset_snapshot}
)
