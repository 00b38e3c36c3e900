WITH runs AS {dated_runs},
expected AS (
    SELECT watchlist_id, source,
           unnest(generate_series(min(run_date), DATE '2025-06-30', INTERVAL 1 DAY))::DATE
               AS run_date
    FROM runs
    GROUP BY watchlist_id, source
)
SELECT e.*, count(run_id) AS attempts,
       CASE WHEN attempts = 0 THEN 'no_run' ELSE 'no_success' END AS reason
FROM expected AS e
LEFT JOIN runs AS r
       ON r.watchlist_id IS NOT DISTINCT FROM e.watchlist_id AND r.source = e.source
      AND r.run_date = e.run_date
GROUP BY e.watchlist_id, e.source, e.run_date
HAVING count(*) FILTER (status = 'success') = 0
