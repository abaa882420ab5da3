-- uses: decoded_messages
WITH spread AS (
    SELECT coin_id, price_change_24h, event_time, msg_offset, partition_no,
        date_trunc('hour', event_time) + to_hours(unnest(generate_series(1, 24))) AS span_end
    FROM decoded_messages
    WHERE coin_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(price_change_24h)
), closes AS (
    SELECT span_end, coin_id, last(price_change_24h ORDER BY event_time, msg_offset, partition_no) AS change
    FROM spread
    GROUP BY ALL
)
SELECT span_end, count(*) AS coin_count, count(*) FILTER (change > 0) AS up_count,
    count(*) FILTER (change < 0) AS down_count, 100 * avg(sign(change)) AS sentiment
FROM closes
GROUP BY ALL
