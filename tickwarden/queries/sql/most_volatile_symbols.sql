WITH days AS (
    SELECT timezone('UTC', observed_at)::DATE AS trade_date, symbol,
        min(price) AS min_price, max(price) AS max_price,
        PERCENT[max(price) - min(price); min(price)] AS volatility_pct
    FROM {_pooled}
    WHERE price > 0
    GROUP BY 1, 2
)
SELECT trade_date,
    (row_number() OVER (PARTITION BY trade_date ORDER BY volatility_pct DESC, symbol))::INT
        AS place,
    symbol, min_price, max_price, volatility_pct
FROM days
QUALIFY place <= 10
