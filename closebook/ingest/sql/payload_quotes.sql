-- One row per payload and listed currency, with the reason if the payload is refused.
WITH documents AS (
    SELECT DISTINCT payload_id, fetched_at, fetch_date, try_cast(body AS JSON) AS document
    FROM fx_payloads
), wanted AS (
    SELECT *, unnest(['ZAR', 'EGP', 'NGN', 'KES', 'ETB', 'AED', 'SAR', 'QAR']) AS quote_currency
    FROM documents
), quotes AS (
    SELECT *, json_extract_string(document, '$.rates.' || quote_currency) AS text,
           CASE WHEN isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS rate
    FROM wanted
)
SELECT payload_id, fetched_at, fetch_date, quote_currency, rate,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_extract_string(document, '$.result') IS DISTINCT FROM 'success'
                THEN 'not_success'
            WHEN json_type(document, '$.rates') IS DISTINCT FROM 'OBJECT' THEN 'no_rates'
            WHEN bool_or(text IS NOT NULL AND rate IS NULL) OVER (PARTITION BY payload_id)
                THEN 'bad_rate'
       END AS reason
FROM quotes
