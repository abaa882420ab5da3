-- Each coin's last fact per clock hour.
-- uses: price_history
SELECT *, date_trunc('hour', recorded_at) AS hour_start
FROM price_history
QUALIFY recency = max(recency) OVER (PARTITION BY coin_id, hour_start)
