-- uses: daily_closes
WITH steps AS (
    SELECT later.coin_id, later.full_date, ln(later.current_price / earlier.current_price) AS step
    FROM daily_closes later
    JOIN daily_closes earlier ON earlier.coin_id = later.coin_id AND earlier.full_date = later.full_date - 1
)
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS day_count, corr(a.step, b.step) AS correlation
FROM steps a
JOIN steps b ON a.full_date = b.full_date AND a.coin_id < b.coin_id
GROUP BY ALL
HAVING day_count >= 10 AND min(a.step) < max(a.step) AND min(b.step) < max(b.step)
