-- uses: feed_elements
SELECT (place - 1) // 500 + 1 AS chunk_no, (place - 500 * (chunk_no - 1))::INT AS feed_no, * EXCLUDE (place)
FROM feed_elements
