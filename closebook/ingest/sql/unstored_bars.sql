-- The first-fetched bars whose key the raw table lacks.
SELECT * FROM {first_fetched_bars} ANTI JOIN price_history USING (ticker, date)
