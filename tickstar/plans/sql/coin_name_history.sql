-- uses: screened_batches
WITH ticks AS (
    SELECT *,
        row_number() OVER (PARTITION BY coin_id ORDER BY event_time, tick_seq) AS place,
        row_number() OVER (PARTITION BY coin_id, symbol, name ORDER BY event_time, tick_seq) AS place_in_name
    FROM screened_batches
    WHERE fits AND event_time IS NOT NULL AND coin_id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL
), versions AS (
    SELECT coin_id, symbol, name, min(place) AS start, min(event_time) AS valid_from, count(*) AS tick_count
    FROM ticks
    GROUP BY coin_id, symbol, name, place - place_in_name
)
SELECT coin_id, (row_number() OVER by_coin)::INT AS version_no, symbol, name, valid_from,
    lead(valid_from) OVER by_coin AS valid_to, tick_count,
    EXISTS (FROM dim_coin c WHERE c.coin_id = v.coin_id AND c.symbol = v.symbol AND c.name = v.name) AS is_stored
FROM versions v
WINDOW by_coin AS (PARTITION BY coin_id ORDER BY start)
