WITH judged AS (
    SELECT delivery_id,
           bar_id IN (SELECT bar_id FROM {ingest_price_bars}) AS is_valid,
           bar_id IN (SELECT bar_id FROM {unstored_bars}) AS is_new
    FROM {dated_bars}
)
SELECT delivery_id,
       count(*) AS bars,
       count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (is_valid AND NOT is_new) AS already_existed,
       count(*) FILTER (NOT is_valid) AS rejected
FROM judged
GROUP BY delivery_id
