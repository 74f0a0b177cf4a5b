WITH ticks AS (
    SELECT *, timezone('UTC', observed_at)::DATE AS trade_date
    FROM (
        SELECT *, false AS is_new FROM {_pooled}
        UNION ALL
        SELECT symbol, price, observed_at, created_at, 'primary', 0, true
        FROM legacy_prices ANTI JOIN primary_prices USING (symbol, observed_at)
    )
), gains AS (SELECT symbol, trade_date, count(*) AS added FROM ticks WHERE is_new GROUP BY 1, 2)
SELECT bars.*, added, if(id IS NULL, 'inserted', 'updated') AS action
FROM {_bars_of_ticks} bars
JOIN gains USING (symbol, trade_date)
LEFT JOIN daily_summary USING (symbol, trade_date)
