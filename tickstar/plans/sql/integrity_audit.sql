WITH keys (table_name, column_name, check_kind, value) AS (
    SELECT 'fact_prices', 'fact_id', 'primary_key', fact_id::VARCHAR FROM fact_prices
    UNION ALL SELECT 'dim_coin', 'coin_key', 'primary_key', coin_key::VARCHAR FROM dim_coin
    UNION ALL SELECT 'dim_date', 'date_key', 'primary_key', date_key::VARCHAR FROM dim_date
    UNION ALL SELECT 'dim_time', 'time_key', 'primary_key', time_key::VARCHAR FROM dim_time
    UNION ALL SELECT 'dim_market', 'market_key', 'primary_key', market_key::VARCHAR FROM dim_market
    UNION ALL SELECT 'dim_coin', 'coin_id', 'unique', coin_id FROM dim_coin
    UNION ALL SELECT 'dim_date', 'full_date', 'unique', full_date::VARCHAR FROM dim_date
    UNION ALL SELECT 'dim_time', 'hour', 'unique', hour::VARCHAR FROM dim_time
    UNION ALL SELECT 'dim_market', 'market_cap_rank', 'unique', market_cap_rank::VARCHAR FROM dim_market
    UNION ALL SELECT 'fact_prices', 'coin_key', 'foreign_key', coin_key::VARCHAR FROM fact_prices
    UNION ALL SELECT 'fact_prices', 'date_key', 'foreign_key', date_key::VARCHAR FROM fact_prices
    UNION ALL SELECT 'fact_prices', 'time_key', 'foreign_key', time_key::VARCHAR FROM fact_prices
    UNION ALL SELECT 'fact_prices', 'market_key', 'foreign_key', market_key::VARCHAR FROM fact_prices
), marked AS (
    SELECT *,
        count(*) OVER (PARTITION BY table_name, column_name, value) > 1 AS is_shared,
        bool_or(check_kind = 'primary_key') OVER (PARTITION BY column_name, value) AS has_parent
    FROM keys
)
SELECT table_name, column_name, check_kind,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (CASE
        WHEN value IS NULL THEN check_kind = 'primary_key'
        WHEN check_kind = 'foreign_key' THEN NOT has_parent
        ELSE is_shared
    END) AS violations
FROM marked
GROUP BY ALL
