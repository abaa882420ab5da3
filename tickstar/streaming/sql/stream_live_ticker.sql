-- uses: priced_messages
SELECT coin_id, symbol, name, current_price, market_cap, volume, price_change_1h, price_change_24h, price_change_7d,
    event_time AS recorded_at, partition_no, msg_offset
FROM priced_messages
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY event_time DESC, msg_offset DESC, partition_no DESC) = 1
