WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY observed_at, batch_id DESC, pos DESC) AS recency
    FROM {_waiting_ticks}
    WHERE price > 0
), standing AS (
    SELECT DISTINCT symbol, batch_id,
        arg_max(price, recency) FILTER (source = 'primary') OVER so_far AS primary_price,
        arg_max(price, recency) FILTER (source = 'secondary') OVER so_far AS secondary_price
    FROM ranked
    WINDOW so_far AS (PARTITION BY symbol ORDER BY batch_id)
), states AS (
    SELECT *, PERCENT[abs(primary_price - secondary_price); primary_price] AS diff_pct,
        coalesce(diff_pct > 1, false) AS flagged
    FROM standing
)
SELECT symbol, batch_id, if(flagged, 'raised', 'cleared') AS alert,
    primary_price, secondary_price, diff_pct
FROM states
QUALIFY flagged <> lag(flagged, 1, false) OVER (PARTITION BY symbol ORDER BY batch_id)
