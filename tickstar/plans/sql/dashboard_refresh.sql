-- uses: star_facts
WITH latest AS (
    SELECT DISTINCT ON (coin_id) * FROM star_facts ORDER BY recency DESC
)
SELECT l.coin_id, l.name AS coin_name, l.full_date, l.current_price AS last_price, l.price_change_24h,
    count(*) AS tick_count, max(f.current_price) AS day_high, min(f.current_price) AS day_low,
    (sum(f.volume) FILTER (f.trading_session = 'Asia Session'))::DECIMAL(38, 0) AS asia_volume,
    (sum(f.volume) FILTER (f.trading_session = 'Europe Session'))::DECIMAL(38, 0) AS europe_volume,
    (sum(f.volume) FILTER (f.trading_session = 'US Session'))::DECIMAL(38, 0) AS us_volume
FROM latest l
JOIN star_facts f ON f.coin_id = l.coin_id AND f.full_date IS NOT DISTINCT FROM l.full_date
GROUP BY ALL
