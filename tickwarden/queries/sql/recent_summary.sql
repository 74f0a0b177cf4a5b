SELECT symbol, trade_date, row_number() OVER (ORDER BY trade_date DESC, symbol) AS line_no,
    COLUMNS('_price$')
FROM daily_summary
WHERE trade_date >= DATE '2025-10-29'
