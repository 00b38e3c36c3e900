-- Every pair that the approximate search may return.
WITH weights AS {profile_weights}
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, sum(a.weight * b.weight) AS similarity
FROM weights AS a JOIN weights AS b USING (price_date)
WHERE a.ticker < b.ticker
GROUP BY ALL
HAVING abs(similarity) >= 0.9
