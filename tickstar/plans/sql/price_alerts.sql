-- uses: price_history
WITH steps AS (
    SELECT fact_id, coin_id, recorded_at, current_price,
        lag(recorded_at) OVER by_coin AS previous_at, lag(current_price) OVER by_coin AS previous_price
    FROM price_history
    WINDOW by_coin AS (PARTITION BY coin_id ORDER BY recency)
)
SELECT *, 100 * (current_price / previous_price - 1) AS move_pct, if(move_pct > 0, 'up', 'down') AS direction
FROM steps
WHERE abs(move_pct) >= 5
