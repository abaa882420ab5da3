-- The loadable parsed ticks, numbered in load order, with the members they are filed under.
-- uses: screened_batches
SELECT *,
    row_number() OVER (ORDER BY batch_id, tick_seq) AS tick_no,
    loaded_at::DATE AS full_date,
    hour(loaded_at)::INT AS hour,
    coalesce(list_position(['bitcoin', 'ethereum', 'solana'], coin_id), 99) AS market_cap_rank
FROM screened_batches
WHERE is_loadable
