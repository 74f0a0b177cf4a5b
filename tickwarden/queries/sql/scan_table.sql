WITH ticks AS (
    SELECT *, if(feed = 0, 'primary_prices', 'secondary_prices') AS table_name FROM {_pooled}
)
SELECT table_name, count(symbol) AS row_count, count(DISTINCT symbol) AS symbols,
    count(symbol) - count(source) AS null_sources,
    min(observed_at) AS first_observed, max(observed_at) AS last_observed, sum(price) AS price_sum
FROM (VALUES ('primary_prices'), ('secondary_prices'), ('unwritten')) listed(table_name)
LEFT JOIN ticks USING (table_name)
GROUP BY table_name
