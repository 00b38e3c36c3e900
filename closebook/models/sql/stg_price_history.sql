-- Going through text rounds the decimal that a double stands for, not its binary value.
SELECT ticker, ticker_name, date AS price_date,
       open::VARCHAR::DECIMAL(18, 4)::DOUBLE AS open_price,
       high::VARCHAR::DECIMAL(18, 4)::DOUBLE AS high_price,
       low::VARCHAR::DECIMAL(18, 4)::DOUBLE AS low_price,
       close::VARCHAR::DECIMAL(18, 4)::DOUBLE AS close_price,
       volume, ingested_at
FROM price_history
WHERE close IS NOT NULL AND volume > 0
