-- uses: priced_messages
WITH fresh AS (
    SELECT partition_no, msg_offset, coin_id, event_time AS recorded_at, current_price
    FROM priced_messages
    QUALIFY (event_time > max(event_time) OVER (
        PARTITION BY partition_no, coin_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT FALSE
), histories AS (
    SELECT *, list(current_price) OVER (
        PARTITION BY partition_no, coin_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM fresh
), anchored AS (
    SELECT * EXCLUDE (earlier),
        list_reduce(earlier, lambda base, price: if(abs(100 * (price / base - 1)) >= 5, price, base)) AS anchor_price
    FROM histories
)
SELECT *, 100 * (current_price / anchor_price - 1) AS move_pct FROM anchored WHERE abs(move_pct) >= 5
