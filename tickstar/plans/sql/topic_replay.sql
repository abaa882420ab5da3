-- uses: decoded_messages
WITH positions AS (
    SELECT partition_no, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS next_offset
    FROM consumer_commits
    WHERE group_name = 'audit_reader'
    GROUP BY partition_no
)
SELECT partition_no, msg_offset, msg_time, coin_id, market_cap, recorded_at
FROM decoded_messages
LEFT JOIN positions USING (partition_no)
WHERE next_offset IS NULL OR msg_offset >= next_offset
