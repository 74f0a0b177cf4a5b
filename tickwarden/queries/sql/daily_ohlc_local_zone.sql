WITH ticks AS (
    SELECT *, timezone('Europe/Helsinki', observed_at)::DATE AS trade_date FROM {_pooled}
)
SELECT * FROM {_bars_of_ticks}
