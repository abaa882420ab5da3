-- uses: price_history
WITH bars AS (
    SELECT coin_id, full_date, time_bucket(INTERVAL 5 MINUTE, recorded_at) AS bar,
        arg_max(current_price, recency) AS price
    FROM price_history
    GROUP BY ALL
), steps AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY coin_id, full_date ORDER BY bar)) AS step FROM bars
)
SELECT coin_id, full_date, count(*) AS return_count, 100 * sqrt(sum(step * step)) AS volatility_pct
FROM steps
WHERE step IS NOT NULL
GROUP BY ALL
