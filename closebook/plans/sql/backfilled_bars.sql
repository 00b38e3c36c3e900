-- What the one-year backfill inserts, apart from the load time.
SELECT * EXCLUDE (bar_id, fetched_at)
FROM {unstored_bars}
WHERE date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
