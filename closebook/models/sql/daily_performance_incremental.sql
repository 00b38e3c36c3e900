WITH known_before AS (
    SELECT * FROM price_history WHERE ingested_at IS NULL OR ingested_at < TIMESTAMP '2025-06-20'
)
SELECT * FROM {mart_daily_performance}
EXCEPT
(WITH price_history AS (FROM known_before) SELECT * FROM {mart_daily_performance})
