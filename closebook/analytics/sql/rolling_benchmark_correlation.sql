WITH paired AS {benchmark_pairs}
SELECT p.ticker, p.price_date, count(*) AS pairs,
       CASE WHEN min(q.return_pct) < max(q.return_pct)
             AND min(q.benchmark_pct) < max(q.benchmark_pct)
            THEN corr(q.return_pct, q.benchmark_pct) END AS correlation
FROM paired AS p
JOIN paired AS q ON q.ticker = p.ticker AND q.price_date BETWEEN p.price_date - 90 AND p.price_date
GROUP BY p.ticker, p.price_date
