-- Reads the enclosing statement's "ticks", which has a trade_date.
SELECT symbol, trade_date,
    first(price ORDER BY observed_at, feed) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY observed_at, feed) AS close_price,
    MEAN[sum(price); count(*)] AS avg_price,
    count(*) AS record_count,
    coalesce(string_agg(DISTINCT source, ',' ORDER BY source), '') AS sources
FROM ticks
GROUP BY symbol, trade_date
