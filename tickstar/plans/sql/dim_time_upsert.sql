-- uses: loadable_batches
WITH debuts AS (
    SELECT DISTINCT ON (hour) * FROM loadable_batches ANTI JOIN dim_time USING (hour) ORDER BY tick_no
)
SELECT *, false AS is_new FROM dim_time
UNION ALL
SELECT (SELECT coalesce(max(time_key), 0) FROM dim_time) + row_number() OVER (ORDER BY tick_no),
    strftime(loaded_at, '%H:%M:%S'), hour, minute(loaded_at)::INT, strftime(loaded_at, '%p'),
    CASE WHEN hour <= 11 THEN 'Asia Session' WHEN hour <= 17 THEN 'Europe Session' ELSE 'US Session' END, true
FROM debuts
