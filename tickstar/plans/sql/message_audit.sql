-- uses: decoded_messages
SELECT partition_no, msg_offset, coalesce(nullif(message_key, ''), 'No Key') AS message_key, name, current_price
FROM decoded_messages
