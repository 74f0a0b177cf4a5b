WITH ticks AS {_pooled},
hours AS (SELECT *, timezone('Europe/Helsinki', hour_start) AS wall FROM {_hours_of_ticks})
SELECT symbol, hour_start,
    strftime(wall, '%Y-%m-%d %H:%M:%S')
        || printf('+%02d:00', date_diff('hour', timezone('UTC', hour_start), wall)) AS local_hour,
    ticks, min_price, max_price, avg_price, price_range, volatility_pct
FROM hours
