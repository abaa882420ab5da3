SELECT name AS coin_name, symbol, current_price, market_cap, volume,
    price_change_1h, price_change_24h, price_change_7d, trend, volatility_level, recorded_at
FROM fact_prices
JOIN dim_coin USING (coin_key)
JOIN dim_market USING (market_key)
QUALIFY row_number() OVER (ORDER BY recorded_at DESC NULLS LAST, fact_id DESC) <= 20
