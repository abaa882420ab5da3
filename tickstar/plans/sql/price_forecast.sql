-- uses: hourly_closes
WITH steps AS (
    SELECT *, ln(current_price / lag(current_price) OVER by_coin) AS later,
        ln(lag(current_price) OVER by_coin / lag(current_price, 2) OVER by_coin) AS earlier
    FROM hourly_closes
    WINDOW by_coin AS (PARTITION BY coin_id ORDER BY hour_start)
), fits AS (
    SELECT coin_id, count(*) AS pair_count,
        if(min(earlier) = max(earlier), avg(later), regr_intercept(later, earlier)) AS a,
        if(min(earlier) = max(earlier), 0, regr_slope(later, earlier)) AS b,
        arg_max(current_price, hour_start) AS last_close, arg_max(later, hour_start) AS last_step
    FROM steps
    WHERE earlier IS NOT NULL
    GROUP BY coin_id
)
SELECT coin_id, pair_count, if(abs(a) > 1e-12, a, 0) AS intercept, if(abs(b) > 1e-12, b, 0) AS slope, last_close,
    last_close * exp(intercept + slope * last_step) AS forecast_price
FROM fits
WHERE pair_count >= 20
