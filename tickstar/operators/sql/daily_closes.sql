-- Each coin's last fact per date.
-- uses: price_history
SELECT * FROM price_history QUALIFY recency = max(recency) OVER (PARTITION BY coin_id, full_date)
