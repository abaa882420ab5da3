WITH positions AS (
    SELECT group_name, partition_no, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS next_offset
    FROM consumer_commits
    GROUP BY group_name, partition_no
), deliveries AS (
    SELECT partition_no, msg_offset, msg_time,
        unnest((SELECT list(DISTINCT group_name) FROM consumer_commits)) AS group_name
    FROM price_messages
)
SELECT group_name, partition_no, next_offset,
    max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS unread_count,
    min(msg_time) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_unread
FROM deliveries
LEFT JOIN positions USING (group_name, partition_no)
GROUP BY ALL
