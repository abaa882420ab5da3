-- uses: price_history
WITH marked AS (
    SELECT *,
        row_number() OVER (PARTITION BY coin_id ORDER BY recency)
            - row_number() OVER (PARTITION BY coin_id, current_price ORDER BY recency) AS run
    FROM price_history
)
SELECT coin_id, arg_min(fact_id, recency) AS first_fact_id, min(recorded_at) AS run_start,
    max(recorded_at) AS run_end, current_price AS price, count(*) AS tick_count
FROM marked
GROUP BY coin_id, current_price, run
HAVING tick_count >= 3 AND run_end >= run_start + INTERVAL 10 MINUTE
