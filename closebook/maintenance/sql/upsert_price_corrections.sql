WITH corrections AS (
    SELECT DISTINCT ON (ticker, date) * EXCLUDE (bar_id, fetched_at), fetched_at AS ingested_at
    FROM {ingest_price_bars}
    WHERE close IS NOT NULL
    ORDER BY fetched_at DESC, bar_id DESC
), applied AS (
    SELECT * FROM corrections AS c
    WHERE NOT EXISTS (
        FROM price_history WHERE ticker = c.ticker AND date = c.date AND ingested_at > c.ingested_at
    )
)
SELECT *, 'kept' AS action FROM price_history ANTI JOIN applied USING (ticker, date)
UNION ALL
SELECT *, 'updated' FROM applied SEMI JOIN price_history USING (ticker, date)
UNION ALL
SELECT *, 'inserted' FROM applied ANTI JOIN price_history USING (ticker, date)
