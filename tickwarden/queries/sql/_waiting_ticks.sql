SELECT DISTINCT batch_id, pos, symbol, price, observed_at, source
FROM tick_batches
WHERE price IS NOT NULL
