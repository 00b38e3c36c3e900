-- The daily returns with their ticker's market.
SELECT r.*, coalesce(market, 'unknown') AS market
FROM {daily_returns} AS r LEFT JOIN asset_registry USING (ticker)
