-- uses: decoded_messages
SELECT partition_no, msg_offset, reject_reason, coin_id, octet_length(msg_value)::INT AS value_bytes
FROM decoded_messages
WHERE reject_reason IS NOT NULL
