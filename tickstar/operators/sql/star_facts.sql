-- Facts of identified coins that match all four dimensions; a greater recency is a later fact.
SELECT *, row_number() OVER (ORDER BY recorded_at NULLS FIRST, fact_id) AS recency
FROM fact_prices
JOIN dim_coin USING (coin_key)
JOIN dim_date USING (date_key)
JOIN dim_time USING (time_key)
JOIN dim_market USING (market_key)
WHERE coin_id IS NOT NULL
