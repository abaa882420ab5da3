-- uses: star_facts
SELECT coin_id, is_weekend, trading_session, count(*) AS tick_count,
    median(abs(price_change_1h)) AS median_move_1h, avg(volume) / nullif(max(coin_mean), 0) AS relative_volume
FROM (SELECT *, avg(volume) OVER (PARTITION BY coin_id) AS coin_mean FROM star_facts)
GROUP BY ALL
