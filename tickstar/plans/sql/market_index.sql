-- uses: daily_closes
WITH closes AS (
    SELECT *, dense_rank() OVER (ORDER BY full_date) AS date_no FROM daily_closes
), steps AS (
    SELECT later.full_date, count(earlier.coin_id) AS member_count,
        coalesce(weighted_avg(later.current_price / earlier.current_price, earlier.market_cap), 1) AS growth
    FROM closes later
    LEFT JOIN closes earlier
        ON earlier.coin_id = later.coin_id AND earlier.date_no = later.date_no - 1 AND earlier.market_cap > 0
    GROUP BY ALL
)
SELECT *, 100 * product(growth) OVER (ORDER BY full_date) AS index_level FROM steps
