-- uses: loadable_batches
WITH debuts AS (
    SELECT DISTINCT ON (market_cap_rank) * FROM loadable_batches
    ANTI JOIN dim_market USING (market_cap_rank)
    ORDER BY tick_no
)
SELECT *, false AS is_new FROM dim_market
UNION ALL
SELECT (SELECT coalesce(max(market_key), 0) FROM dim_market) + row_number() OVER (ORDER BY tick_no),
    market_cap_rank, if(market_cap_rank <= 2, 'Large Cap', 'Mid Cap'), 'Medium', 'Bullish', true
FROM debuts
