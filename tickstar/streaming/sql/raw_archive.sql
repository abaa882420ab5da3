SELECT partition_no, msg_offset, topic, msg_time, msg_time::DATE AS ingest_date, decode(msg_key) AS message_key,
    octet_length(msg_value)::INT AS value_bytes, sha256(msg_value) AS value_sha256
FROM price_messages
