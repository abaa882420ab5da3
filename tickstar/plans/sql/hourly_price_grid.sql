-- uses: price_history, hourly_closes
WITH grid AS (
    SELECT coin_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly_closes
    GROUP BY coin_id
), counts AS (
    SELECT coin_id, date_trunc('hour', recorded_at) AS hour_start, count(*) AS ticks FROM price_history GROUP BY ALL
)
SELECT g.coin_id, g.hour_start, c.current_price AS price, c.recorded_at AS priced_at,
    coalesce(ticks, 0) AS tick_count, ticks IS NULL AS is_filled
FROM grid g
LEFT JOIN counts USING (coin_id, hour_start)
ASOF JOIN hourly_closes c ON c.coin_id = g.coin_id AND g.hour_start >= c.hour_start
