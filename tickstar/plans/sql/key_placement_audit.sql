-- uses: decoded_messages
WITH keyed AS (
    SELECT *, max(event_time) OVER (PARTITION BY message_key, partition_no ORDER BY msg_offset) AS newest
    FROM decoded_messages
    WHERE message_key != ''
)
SELECT message_key,
    count(*) AS message_count,
    count(DISTINCT partition_no)::INT AS partition_count,
    count(*) FILTER (coin_id != message_key) AS mismatch_count,
    count(*) FILTER (event_time < newest) AS out_of_order_count
FROM keyed
GROUP BY ALL
