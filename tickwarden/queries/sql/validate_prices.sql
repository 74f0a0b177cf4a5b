WITH banded AS (
    SELECT batch_id, pos, symbol, tick.price, latest.price AS last_price,
        coalesce(threshold, 0.15) AS allowed,
        if(tick.price > 0, latest.price::DECIMAL(28,8) * (1 - allowed), NULL) AS expected_min,
        if(tick.price > 0, latest.price::DECIMAL(28,8) * (1 + allowed), NULL) AS expected_max,
        CASE
            WHEN tick.price <= 0 THEN 'PRICE_ZERO_OR_NEGATIVE'
            WHEN tick.price < expected_min THEN 'PRICE_DROP_ANOMALY'
            WHEN tick.price > expected_max THEN 'PRICE_SPIKE_ANOMALY'
        END AS reject_reason
    FROM {_waiting_ticks} tick
    LEFT JOIN {_latest_primary} latest USING (symbol)
    LEFT JOIN watchlist USING (symbol)
    WHERE source = 'primary'
)
SELECT batch_id, pos, symbol, price, last_price, allowed AS threshold,
    reject_reason IS NULL AS is_valid, reject_reason, expected_min, expected_max
FROM banded
