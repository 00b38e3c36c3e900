WITH runs AS (
    SELECT *, lead(started_at) OVER feed AS next_started_at,
           row_number() OVER feed
           - count(*) FILTER (status = 'error') OVER feed
               AS island
    FROM {dated_runs}
    WHERE status IN ('success', 'error')
    WINDOW feed AS (PARTITION BY watchlist_id, source ORDER BY started_at, run_id)
)
SELECT first(run_id ORDER BY started_at, run_id) AS first_run_id, watchlist_id, source,
       min(started_at) AS first_failed_at, max(started_at) AS last_failed_at,
       count(*) AS failed_runs,
       last(next_started_at ORDER BY started_at, run_id) AS recovered_at
FROM runs
WHERE status = 'error'
GROUP BY watchlist_id, source, island
