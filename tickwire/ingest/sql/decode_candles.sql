-- Every candle of the responses in which all values exist and fit.
WITH arrays AS (
    SELECT DISTINCT
        payload_id, fetched_at, symbol, candle_interval,
        try(from_json(body, '[["VARCHAR"]]')) AS items
    FROM candle_payloads
    WHERE http_status = 200
),
typed AS (
    SELECT
        payload_id,
        (place - 1)::INTEGER AS position,
        fetched_at,
        upper(symbol) AS symbol,
        candle_interval,
        try(if(e[1]::DECIMAL(38, 19) % 1 = 0, epoch_ms(e[1]::BIGINT), NULL)) AS open_time,
        try(if(e[7]::DECIMAL(38, 19) % 1 = 0, epoch_ms(e[7]::BIGINT), NULL)) AS close_time,
        try_cast(e[2] AS DECIMAL(20, 8)) AS open,
        try_cast(e[3] AS DECIMAL(20, 8)) AS high,
        try_cast(e[4] AS DECIMAL(20, 8)) AS low,
        try_cast(e[5] AS DECIMAL(20, 8)) AS close,
        try_cast(e[6] AS DECIMAL(20, 8)) AS volume,
        try_cast(e[8] AS DECIMAL(20, 8)) AS quote_asset_volume,
        try(if(e[9]::DECIMAL(38, 19) % 1 = 0, e[9]::INTEGER, NULL)) AS number_of_trades,
        try_cast(e[10] AS DECIMAL(20, 8)) AS taker_buy_base_asset_volume,
        try_cast(e[11] AS DECIMAL(20, 8)) AS taker_buy_quote_asset_volume
    FROM (SELECT *, unnest(items) AS e, generate_subscripts(items, 1) AS place FROM arrays)
),
faulty AS (SELECT * FROM typed EXCEPT SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL)
SELECT * FROM typed ANTI JOIN faulty USING (payload_id)
