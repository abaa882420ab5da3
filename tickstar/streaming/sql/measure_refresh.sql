-- uses: star_facts
SELECT coin_id, full_date, trading_session, count(*) AS tick_count,
    max(current_price) AS high_price, min(current_price) AS low_price, avg(current_price) AS mean_price,
    sum(volume)::DECIMAL(38, 0) AS total_volume,
    arg_max(current_price, recency) FILTER (current_price IS NOT NULL) AS last_price,
    arg_max(price_change_24h, recency) FILTER (price_change_24h IS NOT NULL) AS last_change_24h
FROM star_facts
GROUP BY ALL
