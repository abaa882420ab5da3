-- uses: loadable_batches
WITH loaded AS (
    SELECT tick_seq, tick_no, tick_no = min(tick_no) OVER (PARTITION BY coin_id) AS is_debut FROM loadable_batches
)
SELECT batch_id,
    count(*) AS received, count(tick_no) AS inserted, count(*) - count(tick_no) AS rejected,
    min(tick_no) AS first_fact_id, max(tick_no) AS last_fact_id,
    count(*) FILTER (is_debut) AS new_coins
FROM tick_batches
LEFT JOIN loaded USING (tick_seq)
GROUP BY ALL
