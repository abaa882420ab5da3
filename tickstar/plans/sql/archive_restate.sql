-- uses: decoded_messages
WITH archived AS (
    SELECT event_time::DATE AS full_date, coin_id, volume, true AS is_restated
    FROM decoded_messages
    WHERE reject_reason IS NULL
), stored AS (
    SELECT recorded_at::DATE AS full_date, coin_id, volume, false AS is_restated
    FROM fact_prices
    LEFT JOIN dim_coin USING (coin_key)
    WHERE recorded_at IS NOT NULL
)
SELECT full_date, is_restated,
    (SELECT count(*) FROM stored WHERE stored.full_date = result.full_date) AS facts_before,
    count(*) AS facts_after, count(DISTINCT coin_id) AS coins_after, sum(volume)::DECIMAL(38, 0) AS total_volume
FROM (FROM archived UNION ALL FROM stored ANTI JOIN archived USING (full_date)) result
GROUP BY full_date, is_restated
