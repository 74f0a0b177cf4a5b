WITH verdicts AS (
    UNPIVOT (
        SELECT feed || '_prices' AS table_name, id,
            price <= 0 AS positive_price,
            count(*) OVER (PARTITION BY feed, symbol, observed_at) > 1 AS unique_key,
            length(symbol) > 20 OR length(source) > 20 AS text_length,
            symbol NOT IN (SELECT symbol FROM watchlist) AS watched,
            source IS DISTINCT FROM feed AS own_source,
            created_at < observed_at AS time_order
        FROM (
            SELECT *, 'primary' AS feed FROM primary_prices
            UNION ALL
            SELECT *, 'secondary' FROM secondary_prices
        )
        UNION ALL BY NAME
        SELECT 'quality_rejects' AS table_name, id,
            (price <= 0 OR price < expected_range_min OR price > expected_range_max) IS NOT TRUE
                AS justified
        FROM quality_rejects
        UNION ALL BY NAME
        SELECT 'etl_logs' AS table_name, id,
            run_end IS NULL OR status = 'RUNNING' AS closed,
            run_end < run_start AS time_order,
            records_inserted > records_processed AS counts
        FROM etl_logs
        UNION ALL BY NAME
        SELECT 'daily_summary' AS table_name, id,
            low_price <= 0 AS positive_price,
            count(*) OVER (PARTITION BY symbol, trade_date) > 1 AS unique_key,
            NOT (open_price BETWEEN low_price AND high_price
                AND close_price BETWEEN low_price AND high_price
                AND avg_price BETWEEN low_price AND high_price) AS price_order
        FROM daily_summary
    ) ON COLUMNS(* EXCLUDE (table_name, id)) INTO NAME rule VALUE fails
), price_rules AS (
    SELECT unnest(['positive_price', 'unique_key', 'text_length', 'watched', 'own_source',
        'time_order']) AS rule
), rules (table_name, rule, checked) AS (
    SELECT 'primary_prices', rule, (SELECT count(*) FROM primary_prices) FROM price_rules
    UNION ALL
    SELECT 'secondary_prices', rule, (SELECT count(*) FROM secondary_prices) FROM price_rules
    UNION ALL
    SELECT 'quality_rejects', 'justified', count(*) FROM quality_rejects
    UNION ALL
    SELECT 'etl_logs', unnest(['closed', 'time_order', 'counts']), count(*) FROM etl_logs
    UNION ALL
    SELECT 'daily_summary', unnest(['positive_price', 'unique_key', 'price_order']), count(*)
    FROM daily_summary
)
SELECT table_name, rule, checked, count(*) FILTER (fails) AS failed, min(id) FILTER (fails) AS first_id
FROM rules LEFT JOIN verdicts USING (table_name, rule)
GROUP BY table_name, rule, checked
