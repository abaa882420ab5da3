-- Messages with a coin, a valid time and a finite price above zero.
-- uses: decoded_messages
SELECT * FROM decoded_messages
WHERE coin_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(current_price) AND current_price > 0
