-- One tick per quote of a usable response.
-- uses: parsed_responses
WITH quoted AS (
    SELECT response_id, fetched_at, generate_subscripts(quotes, 1)::INT AS quote_no, unnest(quotes) AS quote
    FROM parsed_responses
)
SELECT response_id, quote_no, fetched_at,
    quote ->> 'id' AS coin_id,
    quote ->> 'symbol' AS symbol,
    quote ->> 'name' AS name,
    try_cast((quote -> 'current_price')::VARCHAR AS DOUBLE) AS current_price,
    try_cast(trunc(try_cast((quote -> 'market_cap')::VARCHAR AS DECIMAL(38, 12))) AS BIGINT) AS market_cap,
    try_cast(trunc(try_cast((quote -> 'total_volume')::VARCHAR AS DECIMAL(38, 12))) AS BIGINT) AS volume,
    try_cast((quote -> 'price_change_percentage_1h_in_currency')::VARCHAR AS DOUBLE) AS price_change_1h,
    try_cast((quote -> 'price_change_percentage_24h_in_currency')::VARCHAR AS DOUBLE) AS price_change_24h,
    try_cast((quote -> 'price_change_percentage_7d_in_currency')::VARCHAR AS DOUBLE) AS price_change_7d,
    strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS recorded_at
FROM quoted
