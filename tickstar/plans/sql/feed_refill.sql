-- uses: feed_payload
SELECT chunk_no, count(*)::INT AS row_count, 200 AS status FROM feed_payload GROUP BY chunk_no
