-- Each landed bar once, with the date that its timestamp starts with and only finite numbers.
SELECT bar_id, delivery_id, fetched_at, ticker, ts,
       CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}') AND ts NOT LIKE '0000%'
            THEN try_cast(ts[:10] AS DATE) END AS date,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       try_cast(trunc(volume) AS BIGINT) AS volume
FROM (SELECT DISTINCT * FROM price_bars)
