SELECT p.symbol, p.observed_at, p.price AS primary_price,
    s.observed_at AS secondary_at, s.price AS secondary_price,
    PERCENT[abs(p.price::DECIMAL(19,8) - s.price); p.price] AS diff_pct,
    diff_pct > 1 AS flagged
FROM primary_prices p
ASOF LEFT JOIN secondary_prices s ON p.symbol = s.symbol AND p.observed_at >= s.observed_at
