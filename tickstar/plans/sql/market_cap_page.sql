-- uses: fetched_ticks
SELECT response_id,
    (row_number() OVER (
        PARTITION BY response_id ORDER BY market_cap DESC NULLS LAST, coin_id NULLS LAST, quote_no
    ))::INT AS cap_rank,
    quote_no, coin_id, market_cap, current_price
FROM fetched_ticks
QUALIFY cap_rank <= 100
