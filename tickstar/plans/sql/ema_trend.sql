-- uses: hourly_closes
SELECT coin_id, hour_start, current_price AS close_price,
    list_reduce(so_far, lambda ema, price: ema + (price - ema) * 2 / 13) AS fast_ema,
    list_reduce(so_far, lambda ema, price: ema + (price - ema) * 2 / 27) AS slow_ema,
    CASE WHEN fast_ema > 1.001 * slow_ema THEN 'Bullish' WHEN fast_ema < 0.999 * slow_ema THEN 'Bearish'
        ELSE 'Neutral' END AS trend
FROM (SELECT *, list(current_price) OVER (PARTITION BY coin_id ORDER BY hour_start) AS so_far FROM hourly_closes)
