-- uses: star_facts
SELECT market_cap_category,
    CASE grouping(year, quarter, month, full_date)
        WHEN 0 THEN 'date' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'all'
    END AS grain,
    year, quarter, month, full_date,
    count(*) AS tick_count, count(DISTINCT coin_id) AS coin_count,
    sum(volume)::DECIMAL(38, 0) AS total_volume, avg(price_change_24h) AS mean_change_24h
FROM star_facts
GROUP BY market_cap_category, ROLLUP (year, quarter, month, full_date)
