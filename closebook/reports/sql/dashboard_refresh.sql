WITH charts AS (
    SELECT 'market_overview' AS chart, count(*) AS row_count,
           ['Asset', 'Ticker', 'Latest Price', '1D Return %', '7D Return %', '30D Return %',
            '30D Volatility', 'As Of'] AS labels,
           [count(asset), count(ticker), count(latest_price), count(return_1d_pct),
            count(return_7d_pct), count(return_30d_pct), count(volatility_30d),
            count(as_of)] AS filled
    FROM {report_market_overview}
    UNION ALL
    SELECT 'indexed_prices', count(*), ['Date', 'Asset', 'Indexed Price (Base=100)'],
           [count(price_date), count(asset), count(indexed_price)]
    FROM {report_indexed_prices}
    UNION ALL
    SELECT 'fx_trend', count(*), ['Date', 'Currency', 'USD Rate'],
           [count(rate_date), count(currency), count(usd_rate)]
    FROM {report_fx_trend}
    UNION ALL
    SELECT 'volatility', count(*), ['Asset', '30D Volatility (Daily Return Std Dev)', 'As Of'],
           [count(asset), count(volatility_30d), count(as_of)]
    FROM {report_volatility}
    UNION ALL
    SELECT 'benchmark_correlation', count(*), ['Asset', 'Correlation vs SPY'],
           [count(asset), count(correlation)]
    FROM {report_benchmark_correlation}
)
SELECT chart, generate_subscripts(labels, 1)::INTEGER AS column_position,
       unnest(labels) AS column_label, row_count, unnest(filled) AS filled_count
FROM charts
