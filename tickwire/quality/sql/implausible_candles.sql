-- Each candle and way in which its values contradict each other.
SELECT candle_id, symbol, candle_interval, open_time, fault
FROM (
    SELECT
        candle_id, symbol, candle_interval, open_time,
        open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
            AS price_not_positive,
        high_price < low_price AS high_below_low,
        open_price > high_price OR close_price > high_price AS body_above_high,
        open_price < low_price OR close_price < low_price AS body_below_low,
        volume < 0 OR quote_asset_volume < 0 OR number_of_trades < 0 AS negative_activity,
        taker_buy_base_asset_volume > volume AS taker_volume_above_total,
        close_time < open_time AS closes_before_opening
    FROM candles
)
UNPIVOT (holds FOR fault IN (COLUMNS(* EXCLUDE (candle_id, symbol, candle_interval, open_time))))
WHERE holds
