WITH prices AS (
    SELECT ticker, price_date, date_trunc('month', price_date)::DATE AS month, close_usd
    FROM {usd_prices_all_currencies} WHERE close_usd IS NOT NULL
), held AS (
    SELECT watchlist_id, ticker, (prices.month + INTERVAL 1 MONTH)::DATE AS month,
           arg_max(close_usd, price_date) AS paid
    FROM prices JOIN asset_registry USING (ticker)
    WHERE watchlist_id IS NOT NULL
    GROUP BY watchlist_id, ticker, prices.month
), days AS (
    SELECT DISTINCT watchlist_id, month, price_date FROM held JOIN prices USING (ticker, month)
), growth AS (
    SELECT watchlist_id, days.month, days.price_date, count(*) AS holdings,
           avg(close_usd / paid) AS factor
    FROM days JOIN held USING (watchlist_id, month)
    ASOF JOIN prices ON held.ticker = prices.ticker AND days.price_date >= prices.price_date
    GROUP BY ALL
), month_ends AS (
    SELECT watchlist_id, month, arg_max(factor, price_date) AS factor FROM growth GROUP BY ALL
), starts AS (
    SELECT watchlist_id, min(month) AS first_month FROM held GROUP BY ALL
)
SELECT watchlist_id, price_date, holdings,
       100 * factor * (SELECT coalesce(product(factor), 1) FROM month_ends
                       WHERE watchlist_id = g.watchlist_id AND month < g.month) AS portfolio_value,
       100 * (SELECT arg_max(close_usd, price_date) FROM prices
              WHERE ticker = 'SPY' AND price_date <= g.price_date)
           / (SELECT arg_max(close_usd, price_date) FROM prices
              WHERE ticker = 'SPY' AND price_date < first_month) AS benchmark_value
FROM growth AS g JOIN starts USING (watchlist_id)
