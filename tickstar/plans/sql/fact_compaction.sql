SELECT *, count(*) OVER alike AS copies
FROM fact_prices
WINDOW alike AS (
    PARTITION BY coin_key, recorded_at, current_price, market_cap, volume,
        price_change_1h, price_change_24h, price_change_7d
)
QUALIFY fact_id = min(fact_id) OVER alike
