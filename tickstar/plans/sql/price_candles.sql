-- uses: price_history
SELECT coin_id, width_minutes, time_bucket(to_minutes(width_minutes), recorded_at) AS bar_start,
    arg_min(current_price, recency) AS open_price, max(current_price) AS high_price,
    min(current_price) AS low_price, arg_max(current_price, recency) AS close_price,
    arg_max(volume, recency) FILTER (volume IS NOT NULL) AS close_volume, count(*) AS tick_count
FROM (SELECT *, unnest([1, 60, 1440]) AS width_minutes FROM price_history)
GROUP BY ALL
