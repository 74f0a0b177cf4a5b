SELECT symbol, arg_max(price, observed_at) AS price, max(observed_at) AS observed_at
FROM primary_prices
GROUP BY symbol
