-- uses: fetched_ticks
SELECT coin_id, fetched_at::DATE AS full_date,
    CASE WHEN hour(fetched_at) <= 11 THEN 'Asia Session' WHEN hour(fetched_at) <= 17 THEN 'Europe Session'
        ELSE 'US Session' END AS trading_session,
    count(*) AS tick_count, max(current_price) AS high_price, min(current_price) AS low_price,
    sum(volume)::DECIMAL(38, 0) AS total_volume
FROM fetched_ticks
WHERE length(coin_id) <= 50 AND (length(symbol) <= 10 AND length(name) <= 100) IS NOT FALSE
GROUP BY ALL
