-- The two traits that the risk groups are learned from.
SELECT ticker, median(abs(return_pct)) AS typical_move,
       corr(return_pct, benchmark_pct) AS correlation
FROM {benchmark_pairs}
GROUP BY ticker
HAVING count(*) >= 30 AND count(DISTINCT return_pct) > 1 AND count(DISTINCT benchmark_pct) > 1
