SELECT partition_no,
    msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER by_offset - 1 AS last_missing,
    lead(msg_offset) OVER by_offset - msg_offset - 1 AS missing_count,
    msg_time AS time_before,
    lead(msg_time) OVER by_offset AS time_after
FROM price_messages
WINDOW by_offset AS (PARTITION BY partition_no ORDER BY msg_offset)
QUALIFY missing_count > 0
