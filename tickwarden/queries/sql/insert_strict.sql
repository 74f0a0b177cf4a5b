SELECT symbol, observed_at, count(*) AS offered, min(batch_id) AS first_batch_id,
    any_value(held.price) AS stored_price
FROM {_waiting_ticks} tick LEFT JOIN secondary_prices held USING (symbol, observed_at)
WHERE tick.source = 'secondary'
GROUP BY symbol, observed_at
HAVING offered > 1 OR stored_price IS NOT NULL
