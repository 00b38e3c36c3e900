SELECT market, price_date, CASE WHEN return_pct > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (PARTITION BY market, price_date, side
                           ORDER BY abs(return_pct) DESC, ticker))::INTEGER AS place,
       ticker, close_price, return_pct
FROM {market_returns}
WHERE return_pct != 0
QUALIFY place <= 10
