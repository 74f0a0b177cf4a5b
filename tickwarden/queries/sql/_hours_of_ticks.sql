-- Reads the enclosing statement's "ticks".
SELECT *, PERCENT[price_range; min_price] AS volatility_pct
FROM (
    SELECT symbol,
        timezone('UTC', date_trunc('hour', timezone('UTC', observed_at))) AS hour_start,
        count(*) AS ticks,
        min(price) AS min_price,
        max(price) AS max_price,
        MEAN[sum(price); count(*)] AS avg_price,
        max(price)::DECIMAL(19,8) - min(price) AS price_range
    FROM ticks
    GROUP BY 1, 2
)
