-- Every message with its tick, its event time and the reason why it cannot be loaded.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS text FROM price_messages
), objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS tick FROM texts
), ticks AS (
    SELECT *,
        tick ->> 'coin_id' AS coin_id,
        tick ->> 'symbol' AS symbol,
        tick ->> 'name' AS name,
        try_cast((tick -> 'current_price')::VARCHAR AS DOUBLE) AS current_price,
        try_cast(regexp_extract((tick -> 'market_cap')::VARCHAR, '^-?\d+$') AS BIGINT) AS market_cap,
        try_cast(regexp_extract((tick -> 'volume')::VARCHAR, '^-?\d+$') AS BIGINT) AS volume,
        try_cast((tick -> 'price_change_1h')::VARCHAR AS DOUBLE) AS price_change_1h,
        try_cast((tick -> 'price_change_24h')::VARCHAR AS DOUBLE) AS price_change_24h,
        try_cast((tick -> 'price_change_7d')::VARCHAR AS DOUBLE) AS price_change_7d,
        tick ->> 'recorded_at' AS recorded_at
    FROM objects
), checked AS (
    SELECT *,
        decode(msg_key) AS message_key,
        CASE WHEN regexp_full_match(recorded_at,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(try_cast(recorded_at AS TIMESTAMPTZ))) END AS event_time,
        tick IS NULL
            OR (current_price IS NULL AND (tick ->> 'current_price') IS NOT NULL)
            OR (market_cap IS NULL AND (tick ->> 'market_cap') IS NOT NULL)
            OR (volume IS NULL AND (tick ->> 'volume') IS NOT NULL)
            OR (price_change_1h IS NULL AND (tick ->> 'price_change_1h') IS NOT NULL)
            OR (price_change_24h IS NULL AND (tick ->> 'price_change_24h') IS NOT NULL)
            OR (price_change_7d IS NULL AND (tick ->> 'price_change_7d') IS NOT NULL) AS is_damaged
    FROM ticks
)
SELECT *,
    CASE
        WHEN is_damaged AND coin_id IS NULL THEN 'malformed_json'
        WHEN coin_id IS NULL THEN 'missing_coin_id'
        WHEN length(coin_id) > 50 OR length(symbol) > 10 OR length(name) > 100 THEN 'too_long'
        WHEN NOT (isfinite(current_price) AND isfinite(price_change_1h)
            AND isfinite(price_change_24h) AND isfinite(price_change_7d)) THEN 'non_finite'
        WHEN event_time IS NULL THEN 'bad_timestamp'
    END AS reject_reason
FROM checked
