SELECT symbol, trade_date,
    CASE
        WHEN s.id IS NULL THEN 'missing'
        WHEN t.record_count IS NULL THEN 'no_ticks'
        WHEN s.open_price = t.open_price AND s.high_price = t.high_price
            AND s.low_price = t.low_price AND s.close_price = t.close_price
            AND s.avg_price = t.avg_price AND s.record_count = t.record_count
            AND coalesce(list_aggregate(list_sort(list_distinct(s.sources)), 'string_agg', ','), '')
                = t.sources
            THEN 'equal'
        ELSE 'stale'
    END AS finding,
    s.record_count::BIGINT AS stored_count, t.record_count AS tick_count,
    s.close_price AS stored_close, t.close_price AS tick_close
FROM daily_summary s FULL JOIN {daily_ohlc} t USING (symbol, trade_date)
