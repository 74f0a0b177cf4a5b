WITH ours AS (
    SELECT symbol, arg_max(price, observed_at) AS primary_price
    FROM primary_prices
    WHERE source = 'primary'
    GROUP BY symbol
), compared AS (
    SELECT symbol, primary_price, price AS secondary_price,
        abs(primary_price::DECIMAL(19,8) - price) AS price_diff
    FROM ours LEFT JOIN {_latest_secondary} USING (symbol)
)
SELECT *, PERCENT[price_diff; primary_price] AS diff_pct FROM compared
