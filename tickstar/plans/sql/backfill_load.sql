-- uses: loaded_messages
SELECT fact_id, coin_key, date_key, time_key, market_key, current_price, market_cap, volume,
    price_change_1h, price_change_24h, price_change_7d, event_time AS recorded_at, coin_id,
    first_value(symbol) OVER by_coin AS symbol, first_value(name) OVER by_coin AS name
FROM loaded_messages
WINDOW by_coin AS (PARTITION BY coin_id ORDER BY fact_id)
