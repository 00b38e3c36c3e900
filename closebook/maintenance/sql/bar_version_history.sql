WITH sightings AS (
    SELECT *, lag(close) OVER bar AS earlier, row_number() OVER bar AS position,
           count(*) OVER (PARTITION BY ticker, date) AS total
    FROM {ingest_price_bars}
    WHERE close > 0
    WINDOW bar AS (PARTITION BY ticker, date ORDER BY fetched_at, bar_id)
)
SELECT ticker, date, row_number() OVER versions AS version, close,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
       coalesce(lead(position) OVER versions, total + 1) - position AS sightings
FROM sightings
WHERE earlier IS NULL OR abs(close - earlier) > 0.0001 * earlier
WINDOW versions AS (PARTITION BY ticker, date ORDER BY position)
