SELECT * FROM exchange_rates
UNION ALL
SELECT * EXCLUDE (fetched_at), TIMESTAMP '2025-07-01 01:00:00' FROM {unstored_rates}
