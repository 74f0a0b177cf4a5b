WITH held AS (
    SELECT *, if(timezone('Europe/Helsinki', observed_at)::DATE = '2025-11-04', 1, 0) AS turn
    FROM {_pooled}
    UNION ALL
    SELECT symbol, price, observed_at, created_at, 'primary', 0, 2
    FROM legacy_prices ANTI JOIN primary_prices USING (symbol, observed_at)
), arrived AS (
    SELECT symbol, price, observed_at, source, (source = 'secondary')::INT AS feed, 3 AS turn
    FROM {stream_dedup}
    WHERE source IN ('primary', 'secondary')
), ticks AS (
    SELECT *, timezone('Europe/Helsinki', observed_at)::DATE AS trade_date
    FROM (
        SELECT * FROM held
        UNION ALL BY NAME
        SELECT * FROM arrived ANTI JOIN held USING (symbol, observed_at, feed)
    )
), written AS (SELECT symbol, trade_date, max(turn) AS turn FROM ticks WHERE turn > 0 GROUP BY 1, 2)
SELECT bars.*, ['analytics', 'backfill', 'refresh'][turn] AS written_by
FROM {_bars_of_ticks} bars
JOIN written USING (symbol, trade_date)
