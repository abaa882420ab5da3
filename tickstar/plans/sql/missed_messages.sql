-- uses: decoded_messages, coin_facts
SELECT partition_no, msg_offset, coin_id, current_price, msg_time,
    if(msg_time <= (SELECT max(recorded_at) FROM fact_prices), 'missed', 'pending') AS status
FROM decoded_messages m
WHERE coalesce(reject_reason, 'bad_timestamp') = 'bad_timestamp'
    AND NOT EXISTS (
        FROM coin_facts f
        WHERE f.coin_id = m.coin_id AND f.current_price IS NOT DISTINCT FROM m.current_price
            AND f.recorded_at BETWEEN m.msg_time - INTERVAL 1 SECOND AND m.msg_time + INTERVAL 60 SECOND
    )
