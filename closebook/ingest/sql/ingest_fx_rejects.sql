SELECT DISTINCT payload_id, fetch_date,
       CASE WHEN q.reason IS NULL THEN quote_currency ELSE '*' END AS quote_currency,
       coalesce(q.reason, 'missing_rate') AS reason
FROM {payload_quotes} AS q
WHERE q.reason IS NOT NULL OR rate IS NULL
