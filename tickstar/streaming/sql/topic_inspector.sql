-- uses: decoded_messages
SELECT partition_no, coalesce(nullif(message_key, ''), 'No Key') AS message_key,
    count(*) AS message_count, count(*) FILTER (tick IS NULL) AS malformed_count,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    arg_max_null(msg_time, msg_offset) AS last_time,
    arg_max_null(name, msg_offset) AS last_name,
    arg_max_null(current_price, msg_offset) AS last_price
FROM decoded_messages
GROUP BY 1, 2
