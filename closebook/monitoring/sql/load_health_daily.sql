SELECT run_date, source,
       count(*) AS runs,
       count(*) FILTER (status = 'error') AS errors,
       count(*) FILTER (status = 'success' AND records_loaded = 0) AS empty_successes,
       coalesce(sum(records_loaded), 0)::BIGINT AS records,
       avg(seconds) FILTER (seconds >= 0) AS mean_seconds,
       max(seconds) FILTER (seconds >= 0) AS max_seconds,
       last(error_message ORDER BY started_at, run_id) FILTER (status = 'error') AS last_error
FROM (SELECT *, (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS seconds FROM {dated_runs})
GROUP BY ALL
