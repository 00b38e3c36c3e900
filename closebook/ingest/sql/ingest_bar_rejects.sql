SELECT bar_id, delivery_id, ticker, ts,
       CASE WHEN ticker IS NULL THEN 'no_ticker'
            WHEN ticker NOT IN (SELECT ticker FROM asset_registry) THEN 'unknown_ticker'
            ELSE 'bad_date' END AS reason
FROM {dated_bars}
WHERE bar_id NOT IN (SELECT bar_id FROM {ingest_price_bars})
