WITH returns AS {daily_returns}
SELECT asset.ticker, price_date, asset.return_pct, spy.return_pct AS benchmark_pct
FROM returns AS asset JOIN returns AS spy USING (price_date)
WHERE asset.ticker != 'SPY' AND spy.ticker = 'SPY'
