SELECT * EXCLUDE (bar_id, fetched_at), fetched_at AS ingested_at FROM {first_fetched_bars}
