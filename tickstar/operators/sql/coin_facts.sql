-- Facts of identified coins; a greater recency is a later fact.
SELECT *, recorded_at::DATE AS full_date, row_number() OVER (ORDER BY recorded_at NULLS FIRST, fact_id) AS recency
FROM fact_prices
JOIN dim_coin USING (coin_key)
WHERE coin_id IS NOT NULL
