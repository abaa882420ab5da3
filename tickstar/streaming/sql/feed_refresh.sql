-- uses: feed_elements
SELECT place::INT AS feed_no, * EXCLUDE (place) FROM feed_elements WHERE place <= 20
