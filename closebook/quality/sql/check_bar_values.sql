SELECT ticker, rule_name, count(*) AS failures, min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT *, 'nonpositive_price' AS rule_name FROM price_history
    WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
    UNION ALL
    SELECT *, 'high_below_low' FROM price_history WHERE high < low
    UNION ALL
    SELECT *, 'close_outside_range' FROM price_history
    WHERE low <= high AND close NOT BETWEEN low AND high
    UNION ALL
    SELECT *, 'negative_volume' FROM price_history WHERE volume < 0
)
GROUP BY ALL
