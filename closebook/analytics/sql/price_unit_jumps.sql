WITH neighboured AS (
    SELECT ticker, price_date, lag(price) OVER series AS earlier, price,
           lead(price) OVER series AS later
    FROM (SELECT *, close_price::DECIMAL(24, 4) AS price FROM {daily_closes})
    WINDOW series AS (PARTITION BY ticker ORDER BY price_date)
)
SELECT ticker, price_date, earlier::DOUBLE AS prev_close, price::DOUBLE AS close_price,
       later::DOUBLE AS next_close,
       CASE WHEN price BETWEEN 50 * greatest(earlier, later) AND 200 * least(earlier, later)
                THEN 'too_high'
            WHEN least(earlier, later) >= 50 * price AND greatest(earlier, later) <= 200 * price
                THEN 'too_low' END AS direction,
       CASE direction WHEN 'too_high' THEN close_price / 100 ELSE close_price * 100 END
           AS suggested_close
FROM neighboured
WHERE earlier IS NOT NULL AND later IS NOT NULL AND direction IS NOT NULL
