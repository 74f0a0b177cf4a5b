SELECT (row_number() OVER (ORDER BY symbol, hour_start DESC))::INT AS line_no,
    symbol, hour_start, avg_price, volatility_pct
FROM {hourly_volatility}
QUALIFY line_no <= 10
