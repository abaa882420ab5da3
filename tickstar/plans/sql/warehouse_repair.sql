WITH members AS (
    -- What each fact stands for: the member of its key, or for a broken key what its own values tell.
    SELECT f.*, c.coin_id,
        c.coin_key AS sound_coin, d.date_key AS sound_date, t.time_key AS sound_time, m.market_key AS sound_market,
        if(d.date_key IS NULL, recorded_at::DATE, full_date) AS full_date,
        if(t.time_key IS NULL, hour(recorded_at), t.hour) AS hour,
        CASE WHEN m.market_key IS NOT NULL THEN market_cap_rank
            WHEN c.coin_id IS NOT NULL THEN coalesce(list_position(['bitcoin', 'ethereum', 'solana'], c.coin_id), 99)
        END AS market_cap_rank
    FROM fact_prices f
    LEFT JOIN dim_coin c ON f.coin_key = c.coin_key
    LEFT JOIN dim_date d ON f.date_key = d.date_key
    LEFT JOIN dim_time t ON f.time_key = t.time_key
    LEFT JOIN dim_market m ON f.market_key = m.market_key
), new_dates AS (
    SELECT full_date, (SELECT coalesce(max(date_key), 0) FROM dim_date) + row_number() OVER (ORDER BY full_date) AS key
    FROM (SELECT full_date FROM members WHERE full_date IS NOT NULL EXCEPT SELECT full_date FROM dim_date)
), new_hours AS (
    SELECT hour, (SELECT coalesce(max(time_key), 0) FROM dim_time) + row_number() OVER (ORDER BY hour) AS key
    FROM (SELECT hour FROM members WHERE hour IS NOT NULL EXCEPT SELECT hour FROM dim_time)
), new_ranks AS (
    SELECT market_cap_rank,
        (SELECT coalesce(max(market_key), 0) FROM dim_market) + row_number() OVER (ORDER BY market_cap_rank) AS key
    FROM (
        SELECT market_cap_rank FROM members WHERE market_cap_rank IS NOT NULL
        EXCEPT SELECT market_cap_rank FROM dim_market
    )
), repaired AS (
    SELECT f.*,
        coalesce((SELECT min(coin_key) FROM dim_coin c WHERE c.coin_id = f.coin_id), sound_coin) AS new_coin,
        coalesce((SELECT min(date_key) FROM dim_date d WHERE d.full_date = f.full_date),
            new_dates.key, sound_date) AS new_date,
        coalesce((SELECT min(time_key) FROM dim_time t WHERE t.hour = f.hour), new_hours.key, sound_time) AS new_time,
        coalesce((SELECT min(market_key) FROM dim_market m WHERE m.market_cap_rank = f.market_cap_rank),
            new_ranks.key, sound_market) AS new_market
    FROM members f
    LEFT JOIN new_dates USING (full_date)
    LEFT JOIN new_hours USING (hour)
    LEFT JOIN new_ranks USING (market_cap_rank)
)
SELECT fact_id, new_coin AS coin_key, new_date AS date_key, new_time AS time_key, new_market AS market_key,
    current_price, market_cap, volume, price_change_1h, price_change_24h, price_change_7d, recorded_at,
    [new_coin, new_date, new_time, new_market] IS DISTINCT FROM [coin_key, date_key, time_key, market_key] AS is_changed
FROM repaired
