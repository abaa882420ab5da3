-- uses: price_history
WITH centred AS (
    SELECT *, median(current_price) OVER (PARTITION BY coin_id, full_date) AS median_price
    FROM price_history
    QUALIFY count(*) OVER (PARTITION BY coin_id, full_date) >= 5
)
SELECT fact_id, coin_id, recorded_at, current_price, median_price,
    median(abs(current_price - median_price)) OVER (PARTITION BY coin_id, full_date) AS median_deviation
FROM centred
QUALIFY abs(current_price - median_price) > greatest(6 * median_deviation, 0.15 * median_price)
