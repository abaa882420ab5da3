-- uses: loadable_batches, dim_coin_upsert, dim_date_upsert, dim_time_upsert, dim_market_upsert
SELECT (SELECT coalesce(max(fact_id), 0) FROM fact_prices) + tick_no AS fact_id,
    (SELECT min(coin_key) FROM dim_coin_upsert d WHERE d.coin_id = t.coin_id) AS coin_key,
    (SELECT min(date_key) FROM dim_date_upsert d WHERE d.full_date = t.full_date) AS date_key,
    (SELECT min(time_key) FROM dim_time_upsert d WHERE d.hour = t.hour) AS time_key,
    (SELECT min(market_key) FROM dim_market_upsert d WHERE d.market_cap_rank = t.market_cap_rank) AS market_key,
    current_price, market_cap, volume, price_change_1h, price_change_24h, price_change_7d, loaded_at AS recorded_at
FROM loadable_batches t
