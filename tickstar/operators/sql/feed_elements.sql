-- All facts in feed form, numbered from the newest.
SELECT row_number() OVER (ORDER BY f.recorded_at DESC NULLS LAST, fact_id DESC) AS place,
    name AS coin_name, symbol, current_price, market_cap, volume,
    coalesce(price_change_1h, 0) AS price_change_1h,
    coalesce(price_change_24h, 0) AS price_change_24h,
    coalesce(price_change_7d, 0) AS price_change_7d,
    trend, volatility_level,
    strftime(f.recorded_at, '%Y-%m-%d %H:%M:%S') AS recorded_at
FROM fact_prices f
JOIN dim_coin USING (coin_key)
JOIN dim_market USING (market_key)
