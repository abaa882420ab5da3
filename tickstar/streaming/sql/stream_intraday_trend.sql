-- uses: priced_messages
SELECT coin_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS bucket_start,
    first(current_price ORDER BY event_time, msg_offset, partition_no) AS first_price,
    last(current_price ORDER BY event_time, msg_offset, partition_no) AS last_price,
    avg(current_price) AS mean_price, count(*) AS tick_count
FROM priced_messages
GROUP BY ALL
