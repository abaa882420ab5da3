-- uses: decoded_messages
WITH objects AS (
    SELECT *, msg_time::DATE AS ingest_date, count(*) OVER (PARTITION BY msg_time::DATE) AS message_count,
        to_json(struct_pack(coin_id, symbol, name, recorded_at, market_cap, volume,
            current_price := isnan(current_price), price_change_1h := isnan(price_change_1h),
            price_change_24h := isnan(price_change_24h), price_change_7d := isnan(price_change_7d))) AS kept
    FROM decoded_messages
    WHERE tick IS NOT NULL
), fields AS (
    SELECT ingest_date, message_count, tick, kept, unnest(list_distinct(json_keys(tick))) AS field_name FROM objects
)
SELECT ingest_date, field_name,
    list_contains(json_keys(kept), field_name) AS is_known,
    count(*) AS present_count,
    count(*) FILTER ((tick ->> field_name) IS NULL) AS null_count,
    max(message_count) - count(*) AS absent_count,
    count(*) FILTER ((tick ->> field_name) IS NOT NULL AND (kept ->> field_name) IS NULL) AS lost_count
FROM fields
GROUP BY ALL
