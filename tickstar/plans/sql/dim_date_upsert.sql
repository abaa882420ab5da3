-- uses: loadable_batches
WITH debuts AS (
    SELECT DISTINCT ON (full_date) * FROM loadable_batches ANTI JOIN dim_date USING (full_date) ORDER BY tick_no
)
SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT (SELECT coalesce(max(date_key), 0) FROM dim_date) + row_number() OVER (ORDER BY tick_no),
    full_date, day(full_date)::INT, month(full_date)::INT, year(full_date)::INT, quarter(full_date)::INT,
    dayname(full_date), monthname(full_date), isodow(full_date) > 5, true
FROM debuts
