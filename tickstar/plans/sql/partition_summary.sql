SELECT partition_no,
    count(*) AS message_count,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    min(msg_time) AS first_time, max(msg_time) AS last_time,
    count(*) FILTER (coalesce(octet_length(msg_key), 0) = 0) AS keyless_count,
    count(DISTINCT msg_key) FILTER (octet_length(msg_key) > 0) AS key_count
FROM price_messages
GROUP BY ALL
