WITH ticks AS (
    SELECT * FROM {_pooled}
    QUALIFY row_number() OVER (PARTITION BY symbol, observed_at ORDER BY feed DESC) = 1
), grid AS (
    SELECT symbol, unnest(generate_series(
        TIMESTAMPTZ '2025-10-29 00:00:00+00', TIMESTAMPTZ '2025-11-05 14:00:00+00', INTERVAL 1 HOUR
    )) AS grid_at
    FROM (SELECT DISTINCT symbol FROM ticks)
)
SELECT grid.symbol, grid_at, price, observed_at, source
FROM grid ASOF JOIN ticks ON grid.symbol = ticks.symbol AND grid_at >= observed_at
