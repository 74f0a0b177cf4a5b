WITH sent AS (
    SELECT symbol, observed_at, price, 0 AS stage, 0 AS batch_id, 0 AS pos FROM primary_prices
    UNION ALL
    SELECT symbol, observed_at, price, 1, batch_id, pos
    FROM {_waiting_ticks}
    WHERE source = 'primary'
)
SELECT symbol, observed_at, count(*) AS versions, count(DISTINCT price) AS distinct_prices,
    first(price ORDER BY stage, batch_id, pos) AS kept_price,
    last(price ORDER BY stage, batch_id, pos) AS last_sent_price,
    min(stage) = 0 AS was_stored
FROM sent
GROUP BY symbol, observed_at
HAVING distinct_prices > 1
