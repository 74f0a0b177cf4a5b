SELECT symbol, gap_start, gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start) + 30000000) // 60000000 - 1 AS missed_polls,
    price_before, price_after
FROM (
    SELECT symbol, observed_at AS gap_start, lead(observed_at) OVER series AS gap_end,
        price AS price_before, lead(price) OVER series AS price_after
    FROM primary_prices
    WINDOW series AS (PARTITION BY symbol ORDER BY observed_at)
)
WHERE gap_end >= gap_start + INTERVAL 90 SECONDS
