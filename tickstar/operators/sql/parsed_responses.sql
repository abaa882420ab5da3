-- One row per response; its quotes are null unless it is usable.
WITH arrays AS (
    SELECT *, CASE WHEN http_status = 200 AND try(json_type(body)) = 'ARRAY' THEN body::JSON -> '$[*]' END AS elements
    FROM (SELECT DISTINCT * FROM quote_responses)
)
SELECT *,
    CASE WHEN len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) = len(elements) THEN elements END AS quotes
FROM arrays
