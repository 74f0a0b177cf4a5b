WITH held AS {_pooled},
arrived AS (
    SELECT symbol, price, observed_at, source, (source = 'secondary')::INT AS feed, true AS is_new
    FROM {stream_dedup}
    WHERE source IN ('primary', 'secondary')
), ticks AS (
    SELECT *, timezone('UTC', observed_at)::DATE AS trade_date
    FROM (
        SELECT * FROM held
        UNION ALL BY NAME
        SELECT * FROM arrived ANTI JOIN held USING (symbol, observed_at, feed)
    )
), gains AS (SELECT symbol, trade_date FROM ticks WHERE is_new)
SELECT *, true AS refreshed FROM {_bars_of_ticks} SEMI JOIN gains USING (symbol, trade_date)
UNION ALL
SELECT *, false FROM {_stored_bars} ANTI JOIN gains USING (symbol, trade_date)
