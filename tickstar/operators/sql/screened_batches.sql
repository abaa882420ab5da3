-- Every parsed tick with its event time and whether the warehouse can store it.
SELECT *,
    CASE WHEN regexp_full_match(recorded_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
        THEN make_timestamp(epoch_us(try_cast(recorded_at AS TIMESTAMPTZ))) END AS event_time,
    (isfinite(current_price) AND isfinite(price_change_1h)
        AND isfinite(price_change_24h) AND isfinite(price_change_7d)) IS NOT FALSE AS is_finite,
    (length(coin_id) <= 50 AND length(symbol) <= 10 AND length(name) <= 100) IS NOT FALSE AS fits,
    coin_id IS NOT NULL AND is_finite AND fits AS is_loadable
FROM tick_batches
