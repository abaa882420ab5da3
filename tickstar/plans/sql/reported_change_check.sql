-- uses: price_history
SELECT f.fact_id, f.coin_id, b.fact_id AS base_fact_id, b.current_price AS base_price,
    100 * (f.current_price / b.current_price - 1) AS own_change, f.price_change_24h AS reported_change,
    abs(own_change - reported_change) > 1 AS disagrees
FROM price_history f
LEFT JOIN price_history b ON b.coin_id = f.coin_id
    AND b.recorded_at BETWEEN f.recorded_at - INTERVAL 25 HOUR AND f.recorded_at - INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY f.fact_id ORDER BY b.recency DESC) = 1
