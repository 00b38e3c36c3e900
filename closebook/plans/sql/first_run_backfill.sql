WITH price_history AS (SELECT *, fetched_at AS ingested_at FROM {ingest_lookback_historical})
SELECT * FROM {mart_daily_performance}
