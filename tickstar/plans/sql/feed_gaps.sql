-- uses: coin_facts
WITH times AS (
    SELECT DISTINCT coin_id, recorded_at, dense_rank() OVER (ORDER BY recorded_at) AS moment_no
    FROM coin_facts
    WHERE recorded_at IS NOT NULL
)
SELECT coin_id, recorded_at AS gap_start, lead(recorded_at) OVER by_coin AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
    lead(moment_no) OVER by_coin = moment_no + 1 AS is_outage
FROM times
WINDOW by_coin AS (PARTITION BY coin_id ORDER BY recorded_at)
QUALIFY gap_end > gap_start + INTERVAL 15 MINUTE
