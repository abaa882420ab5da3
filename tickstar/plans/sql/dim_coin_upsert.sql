-- uses: loadable_batches
WITH debuts AS (
    SELECT DISTINCT ON (coin_id) * FROM loadable_batches ANTI JOIN dim_coin USING (coin_id) ORDER BY tick_no
)
SELECT *, false AS is_new FROM dim_coin
UNION ALL
SELECT (SELECT coalesce(max(coin_key), 0) FROM dim_coin) + row_number() OVER (ORDER BY tick_no),
    coin_id, symbol, name, NULL, NULL, NULL, true
FROM debuts
