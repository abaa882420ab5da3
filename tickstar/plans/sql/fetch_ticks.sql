-- uses: fetched_ticks
SELECT * EXCLUDE (fetched_at) FROM fetched_ticks
