-- uses: feed_elements
SELECT place::INT AS feed_no, * EXCLUDE (place), (count(*) OVER ())::INT AS rows_pushed, 200 AS status
FROM feed_elements
WHERE place <= 20
