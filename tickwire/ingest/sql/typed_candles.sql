-- Every accepted candle envelope as a staged row.
-- uses: accepted_envelopes
SELECT
    id AS candle_id,
    process_at,
    TIMESTAMP '2025-07-01' AS processed_dttm,
    v['symbol'] AS symbol,
    v['interval'] AS candle_interval,
    try_cast(v['open_time'] AS TIMESTAMP) AS open_time,
    try_cast(v['close_time'] AS TIMESTAMP) AS close_time,
    try_cast(v['open'] AS DECIMAL(20, 8)) AS open_price,
    try_cast(v['high'] AS DECIMAL(20, 8)) AS high_price,
    try_cast(v['low'] AS DECIMAL(20, 8)) AS low_price,
    try_cast(v['close'] AS DECIMAL(20, 8)) AS close_price,
    try_cast(v['volume'] AS DECIMAL(20, 8)) AS volume,
    try_cast(v['quote_asset_volume'] AS DECIMAL(20, 8)) AS quote_asset_volume,
    try_cast(v['number_of_trades'] AS INTEGER) AS number_of_trades,
    try_cast(v['taker_buy_base_asset_volume'] AS DECIMAL(20, 8)) AS taker_buy_base_asset_volume,
    try_cast(v['taker_buy_quote_asset_volume'] AS DECIMAL(20, 8)) AS taker_buy_quote_asset_volume,
    try_cast(v['created_at'] AS TIMESTAMP) AS created_at
FROM accepted_envelopes
WHERE table_name = 'raw_candles'
