SELECT partition_no, msg_offset, msg_time, decode(msg_key) AS message_key, octet_length(msg_value)::INT AS value_bytes
FROM price_messages
QUALIFY min(msg_time) OVER (PARTITION BY partition_no ORDER BY msg_offset DESC) >= TIMESTAMP '2025-01-29'
