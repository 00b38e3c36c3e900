-- The log rows that have a source and a start.
SELECT *, started_at::DATE AS run_date
FROM ingestion_log
WHERE source IS NOT NULL AND started_at IS NOT NULL
