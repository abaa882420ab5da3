-- uses: parsed_responses, fetched_ticks, watchlist_entries
WITH left_out AS (
    SELECT response_id, count(*) AS missing
    FROM parsed_responses
    JOIN watchlist_entries USING (watchlist_id)
    ANTI JOIN fetched_ticks USING (response_id, coin_id)
    WHERE quotes IS NOT NULL
    GROUP BY ALL
)
SELECT date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS response_count,
    count(*) FILTER (quotes IS NULL) AS failed_count,
    count(*) FILTER (http_status = 429) AS limited_count,
    coalesce(sum(len(quotes)), 0)::BIGINT AS quote_count,
    coalesce(sum(missing), 0)::BIGINT AS missing_count
FROM parsed_responses
LEFT JOIN left_out USING (response_id)
GROUP BY ALL
