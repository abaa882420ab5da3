-- uses: watchlist_entries, coin_facts
WITH latest AS (
    SELECT DISTINCT ON (coin_id) * FROM coin_facts ORDER BY recency DESC
)
SELECT watchlist_id, coin_id, fact_id IS NOT NULL AS has_quote,
    current_price, market_cap, price_change_24h, recorded_at,
    market_cap / nullif(sum(market_cap) OVER (PARTITION BY watchlist_id), 0) AS cap_share
FROM watchlist_entries
LEFT JOIN latest USING (coin_id)
