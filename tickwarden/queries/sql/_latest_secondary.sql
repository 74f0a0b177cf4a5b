SELECT symbol, arg_max(price, observed_at) AS price FROM secondary_prices GROUP BY symbol
