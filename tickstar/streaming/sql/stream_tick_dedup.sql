-- uses: decoded_messages
SELECT DISTINCT coin_id, event_time AS recorded_at, current_price, market_cap, volume,
    price_change_1h, price_change_24h, price_change_7d
FROM decoded_messages
WHERE reject_reason IS NULL
