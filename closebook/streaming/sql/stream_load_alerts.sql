SELECT source, date_trunc('hour', started_at) AS hour_start, count(*) AS runs,
       count(*) FILTER (status = 'error') AS errors,
       count(DISTINCT watchlist_id) FILTER (status = 'error') AS failing_watchlists,
       min(started_at) FILTER (status = 'error') AS first_error_at,
       errors / runs AS error_share
FROM {dated_runs}
GROUP BY source, hour_start
HAVING errors > 0
