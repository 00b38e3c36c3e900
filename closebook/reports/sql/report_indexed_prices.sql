SELECT price_date, ticker_name AS asset,
       round(ticks * 1e4 / nullif(first(ticks) OVER series, 0)) / 100 AS indexed_price
FROM {measured_bars}
WHERE price_date >= DATE '2025-04-01'
  AND ticker IN (SELECT ticker FROM asset_registry WHERE charted)
WINDOW series AS (PARTITION BY ticker ORDER BY position)
