SELECT batch_id, pos, tick.symbol,
    CASE
        WHEN NOT is_valid THEN 'rejected'
        WHEN held.id IS NOT NULL THEN 'skipped'
        WHEN row_number() OVER same_key > 1 THEN 'skipped'
        ELSE 'inserted'
    END AS outcome,
    reject_reason
FROM {_waiting_ticks} tick
JOIN {validate_prices} USING (batch_id, pos)
LEFT JOIN primary_prices held ON held.symbol = tick.symbol AND held.observed_at = tick.observed_at
WINDOW same_key AS (PARTITION BY tick.symbol, tick.observed_at, is_valid ORDER BY batch_id, pos)
