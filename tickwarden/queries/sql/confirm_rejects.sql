WITH nearest AS (
    SELECT r.id, r.symbol, r.price, s.observed_at AS secondary_at, s.price AS secondary_price
    FROM quality_rejects r LEFT JOIN secondary_prices s USING (symbol)
    QUALIFY row_number() OVER (
        PARTITION BY r.id
        ORDER BY abs(epoch_us(s.observed_at) - epoch_us(r.observed_at)), s.observed_at
    ) = 1
)
SELECT *,
    CASE WHEN price > 0 THEN PERCENT[abs(price::DECIMAL(19,8) - secondary_price); price] END
        AS diff_pct,
    coalesce(diff_pct <= 1, false) AS confirmed
FROM nearest
