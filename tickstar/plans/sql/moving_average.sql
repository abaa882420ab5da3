-- uses: price_history
SELECT fact_id, coin_id, recorded_at,
    count(*) OVER last_hour AS tick_count, avg(current_price) OVER last_hour AS mean_price,
    max(current_price) OVER last_hour AS high_price, min(current_price) OVER last_hour AS low_price
FROM price_history
WINDOW last_hour AS (
    PARTITION BY coin_id ORDER BY epoch_us(recorded_at) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
)
