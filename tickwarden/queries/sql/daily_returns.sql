SELECT bar.symbol, bar.trade_date, bar.close_price,
    any_value(other.close_price) FILTER (other.trade_date = bar.trade_date - 1) AS previous_close,
    PERCENT[bar.close_price::DECIMAL(19,8) - previous_close; previous_close] AS return_pct,
    count(*) AS bars_7d,
    MEAN[sum(other.close_price); count(*)] AS avg_close_7d
FROM daily_summary bar
JOIN daily_summary other
    ON other.symbol = bar.symbol AND other.trade_date BETWEEN bar.trade_date - 6 AND bar.trade_date
GROUP BY 1, 2, 3
