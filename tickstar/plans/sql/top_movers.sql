-- uses: coin_facts
WITH closes AS (
    SELECT DISTINCT ON (coin_id, full_date) *
    FROM coin_facts
    WHERE recorded_at IS NOT NULL AND price_change_24h IS NOT NULL
    ORDER BY recency DESC
)
SELECT full_date, if(price_change_24h > 0, 'gainer', 'loser') AS side,
    (row_number() OVER (PARTITION BY full_date, side ORDER BY abs(price_change_24h) DESC, coin_id))::INT AS mover_rank,
    coin_id, price_change_24h, current_price
FROM closes
WHERE price_change_24h != 0
QUALIFY mover_rank <= 5
