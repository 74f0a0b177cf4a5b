SELECT symbol, trade_date, open_price, high_price, low_price, close_price, avg_price,
    record_count::BIGINT AS record_count,
    coalesce(list_aggregate(sources, 'string_agg', ','), '') AS sources
FROM daily_summary
