-- Ids and keys are those of a stream that catches up in one batch.
-- uses: loaded_messages
SELECT fact_id, coin_key, date_key, time_key, market_key, current_price, market_cap, volume,
    price_change_1h, price_change_24h, price_change_7d, event_time AS recorded_at, coin_id, full_date, hour,
    CASE WHEN hour <= 11 THEN 'Asia Session' WHEN hour <= 17 THEN 'Europe Session'
        ELSE 'US Session' END AS trading_session,
    market_cap_rank, if(market_cap_rank <= 2, 'Large Cap', 'Mid Cap') AS market_cap_category
FROM loaded_messages
