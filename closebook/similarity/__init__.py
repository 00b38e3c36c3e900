"""Asset co-movement: watchlist correlations, market-wide similarity search and factor loadings."""
