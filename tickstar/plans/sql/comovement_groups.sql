-- uses: price_history, return_correlation
WITH RECURSIVE links AS (
    SELECT unnest([coin_a, coin_b]) AS coin_id, unnest([coin_b, coin_a]) AS peer
    FROM return_correlation
    WHERE day_count >= 15 AND correlation >= 0.8
), reached (origin, coin_id) AS (
    SELECT DISTINCT coin_id, coin_id FROM price_history
    UNION
    SELECT origin, peer FROM reached JOIN links USING (coin_id)
)
SELECT coin_id, min(origin) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.coin_id = reached.coin_id) AS link_count
FROM reached
GROUP BY coin_id
