SELECT * FROM price_history
UNION ALL
SELECT * EXCLUDE (bar_id, fetched_at), TIMESTAMP '2025-07-01 01:00:00' FROM {unstored_bars}
