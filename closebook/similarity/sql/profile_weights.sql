-- The non-zero entries of every profile.
WITH centred AS (
    SELECT ticker, price_date, return_pct - avg(return_pct) OVER series AS deviation
    FROM {daily_returns}
    WHERE price_date >= DATE '2025-04-01'
    WINDOW series AS (PARTITION BY ticker)
    QUALIFY count(*) OVER series >= 30 AND count(DISTINCT return_pct) OVER series > 1
)
SELECT ticker, price_date,
       deviation / sqrt(sum(deviation * deviation) OVER (PARTITION BY ticker)) AS weight
FROM centred
