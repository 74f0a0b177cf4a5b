SELECT 'old' AS store_name, * FROM {add_source_column}
UNION ALL
SELECT 'current', * FROM primary_prices
