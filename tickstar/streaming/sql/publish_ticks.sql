-- Partitions and offsets are the topic's choice and are left out.
-- uses: fetched_ticks
SELECT coin_id AS message_key, 10 AS field_count, * EXCLUDE (response_id, quote_no, fetched_at)
FROM fetched_ticks
WHERE coin_id IS NOT NULL
