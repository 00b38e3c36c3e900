SELECT asset, volatility_30d, as_of FROM {report_market_overview} WHERE volatility_30d IS NOT NULL
