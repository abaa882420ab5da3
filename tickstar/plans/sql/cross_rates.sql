-- uses: price_history
SELECT f.fact_id, f.coin_id, f.recorded_at, b.fact_id AS base_fact_id, b.current_price AS base_price,
    f.current_price / b.current_price AS rate
FROM price_history f
LEFT JOIN (FROM price_history WHERE coin_id = 'bitcoin') b
    ON b.recorded_at BETWEEN f.recorded_at - INTERVAL 5 MINUTE AND f.recorded_at
WHERE f.coin_id != 'bitcoin'
QUALIFY row_number() OVER (PARTITION BY f.fact_id ORDER BY b.recency DESC) = 1
