SELECT fact_id, coin_id, symbol, name, current_price, market_cap, volume,
    price_change_1h, price_change_24h, price_change_7d, recorded_at,
    full_date, year, quarter, month, day_name, is_weekend, hour, am_pm, trading_session,
    market_cap_rank, market_cap_category, volatility_level, trend
FROM fact_prices
JOIN dim_coin USING (coin_key)
JOIN dim_date USING (date_key)
JOIN dim_time USING (time_key)
JOIN dim_market USING (market_key)
