SELECT symbol, observed_at, price, source, NULL::BIGINT AS batch_id FROM primary_prices
UNION ALL
SELECT symbol, observed_at, price, source, batch_id
FROM {stream_dedup} ANTI JOIN primary_prices USING (symbol, observed_at)
WHERE source = 'primary'
