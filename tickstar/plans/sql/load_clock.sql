-- uses: screened_batches
SELECT tick_seq, load_time, event_time,
    CASE WHEN hour(load_time) BETWEEN 0 AND 11 THEN 'Asia Session'
        WHEN hour(load_time) BETWEEN 12 AND 17 THEN 'Europe Session'
        WHEN hour(load_time) BETWEEN 18 AND 23 THEN 'US Session' END AS load_session,
    CASE WHEN hour(event_time) BETWEEN 0 AND 11 THEN 'Asia Session'
        WHEN hour(event_time) BETWEEN 12 AND 17 THEN 'Europe Session'
        WHEN hour(event_time) BETWEEN 18 AND 23 THEN 'US Session' END AS event_session,
    date_trunc('hour', load_time) != date_trunc('hour', event_time) AS is_refiled
FROM (
    SELECT tick_seq, loaded_at + INTERVAL 330 MINUTE AS load_time, event_time + INTERVAL 330 MINUTE AS event_time
    FROM screened_batches
)
