-- uses: screened_batches
WITH latencies AS (
    SELECT date_trunc('hour', loaded_at) AS hour_start, epoch_us(loaded_at) - epoch_us(event_time) AS micros
    FROM screened_batches
), ranked AS (
    SELECT *,
        100 * count(micros) OVER (PARTITION BY hour_start ORDER BY micros) AS reached,
        count(micros) OVER (PARTITION BY hour_start) AS total
    FROM latencies
)
SELECT hour_start,
    count(*) AS tick_count,
    count(micros) AS timed_count,
    count(*) FILTER (micros < 0) AS early_count,
    count(*) FILTER (micros > 60000000) AS late_count,
    min(micros) FILTER (reached >= 50 * total) AS p50_micros,
    min(micros) FILTER (reached >= 95 * total) AS p95_micros,
    min(micros) FILTER (reached >= 99 * total) AS p99_micros,
    max(micros) AS max_micros
FROM ranked
GROUP BY ALL
