SELECT symbol, price, observed_at, created_at, source, 0 AS feed FROM primary_prices
UNION ALL
SELECT symbol, price, observed_at, created_at, source, 1 AS feed FROM secondary_prices
