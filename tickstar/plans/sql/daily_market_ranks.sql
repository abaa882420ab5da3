-- uses: coin_facts
WITH caps AS (
    SELECT full_date, coin_id, arg_max(market_cap, recency) AS market_cap
    FROM coin_facts
    WHERE recorded_at IS NOT NULL AND market_cap > 0
    GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY full_date ORDER BY market_cap DESC, coin_id))::INT AS cap_rank,
        if(cap_rank <= 2, 'Large Cap', 'Mid Cap') AS market_cap_category,
        market_cap / sum(market_cap) OVER (PARTITION BY full_date) AS cap_share
    FROM caps
)
SELECT today.*, yesterday.cap_rank - today.cap_rank AS rank_change
FROM ranked today
LEFT JOIN ranked yesterday ON yesterday.coin_id = today.coin_id AND yesterday.full_date = today.full_date - 1
