-- Loadable messages with the ids and keys they get in an empty warehouse.
-- uses: decoded_messages
WITH numbered AS (
    SELECT *,
        row_number() OVER (ORDER BY event_time, msg_offset, partition_no) AS fact_id,
        event_time::DATE AS full_date,
        hour(event_time)::INT AS hour,
        coalesce(list_position(['bitcoin', 'ethereum', 'solana'], coin_id), 99) AS market_cap_rank
    FROM decoded_messages
    WHERE reject_reason IS NULL
), debuts AS (
    SELECT *,
        min(fact_id) OVER (PARTITION BY coin_id) AS coin_debut,
        min(fact_id) OVER (PARTITION BY full_date) AS date_debut,
        min(fact_id) OVER (PARTITION BY hour) AS time_debut,
        min(fact_id) OVER (PARTITION BY market_cap_rank) AS market_debut
    FROM numbered
)
SELECT *,
    dense_rank() OVER (ORDER BY coin_debut) AS coin_key,
    dense_rank() OVER (ORDER BY date_debut) AS date_key,
    dense_rank() OVER (ORDER BY time_debut) AS time_key,
    dense_rank() OVER (ORDER BY market_debut) AS market_key
FROM debuts
