SELECT ticker_name AS asset, ticker, latest_close AS latest_price, return_1d_pct, return_7d_pct,
       return_30d_pct, volatility_30d, latest_price_date AS as_of
FROM {asset_snapshot}
