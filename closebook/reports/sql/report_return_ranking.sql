SELECT row_number() OVER (ORDER BY return_30d_pct DESC NULLS LAST, ticker) AS return_rank,
       ticker, asset, return_30d_pct, as_of
FROM {report_market_overview}
