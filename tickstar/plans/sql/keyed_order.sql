-- Partitions and offsets are the topic's choice and are left out.
-- uses: screened_batches
SELECT coin_id AS message_key,
    row_number() OVER (PARTITION BY coin_id ORDER BY event_time NULLS LAST, tick_seq) AS key_no,
    coin_id, symbol, name, current_price, market_cap, volume,
    price_change_1h, price_change_24h, price_change_7d, recorded_at
FROM screened_batches
WHERE coin_id IS NOT NULL AND is_finite
