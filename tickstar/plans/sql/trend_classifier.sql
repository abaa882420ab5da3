-- The predicted probability is learned and is left out.
-- uses: hourly_closes
SELECT coin_id, hour_start, lead(current_price) OVER by_coin > current_price AS went_up
FROM hourly_closes
WINDOW by_coin AS (PARTITION BY coin_id ORDER BY hour_start)
QUALIFY lead(recorded_at) OVER by_coin <= recorded_at + INTERVAL 24 HOUR AND full_date >= max(full_date) OVER () - 6
