SELECT * FROM {closes_with_returns} WHERE return_pct IS NOT NULL
