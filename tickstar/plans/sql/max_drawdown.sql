-- uses: price_history
WITH peaks AS (
    SELECT *, max(current_price) OVER (PARTITION BY coin_id ORDER BY recency) AS peak_price FROM price_history
), troughs AS (
    SELECT DISTINCT ON (coin_id) *, 100 * (1 - current_price / peak_price) AS drawdown_pct
    FROM peaks
    ORDER BY drawdown_pct DESC, recency
)
SELECT coin_id, drawdown_pct, peak_price,
    (SELECT min(recorded_at) FROM peaks p WHERE p.coin_id = t.coin_id AND p.current_price = t.peak_price) AS peak_at,
    current_price AS trough_price, recorded_at AS trough_at
FROM troughs t
