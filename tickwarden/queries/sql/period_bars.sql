WITH days AS (
    SELECT *, unnest(['week', 'month']) AS period, greatest(record_count, 0) AS weight
    FROM daily_summary
)
SELECT symbol, period, date_trunc(period, trade_date)::DATE AS period_start,
    arg_min(open_price, trade_date) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    arg_max(close_price, trade_date) AS close_price,
    MEAN[sum(avg_price::DECIMAL(28,8) * weight); sum(weight)] AS avg_price,
    sum(record_count)::BIGINT AS record_count,
    coalesce(list_aggr(list_sort(list_distinct(flatten(list(sources)))), 'string_agg', ','), '')
        AS sources,
    count(*) AS bars
FROM days
GROUP BY 1, 2, 3
