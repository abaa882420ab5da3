-- uses: decoded_messages
WITH pauses AS (
    SELECT coin_id, event_time,
        event_time > lag(event_time) OVER (PARTITION BY coin_id ORDER BY event_time) + INTERVAL 10 MINUTE AS is_restart
    FROM decoded_messages
    WHERE coin_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT coin_id, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS tick_count
FROM (SELECT *, count(*) FILTER (is_restart) OVER (PARTITION BY coin_id ORDER BY event_time) AS stretch FROM pauses)
GROUP BY coin_id, stretch
