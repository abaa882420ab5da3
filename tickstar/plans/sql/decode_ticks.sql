-- uses: decoded_messages
SELECT partition_no, msg_offset, coin_id, symbol, name, current_price, market_cap, volume,
    price_change_1h, price_change_24h, price_change_7d, recorded_at, is_damaged
FROM decoded_messages
