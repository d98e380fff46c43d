-- The latest close of the 24 hours up to each article, and of the 24 hours after it.
-- uses: symbol_mentions
WITH closes AS (
    SELECT symbol, close_time, first(close_price ORDER BY candle_id) AS price
    FROM candles
    WHERE symbol IS NOT NULL AND close_time IS NOT NULL AND close_price IS NOT NULL
    GROUP BY symbol, close_time
),
mentions AS (
    SELECT DISTINCT news_id, pub_date, sentiment, symbol, pub_date + INTERVAL 24 HOURS AS day_after
    FROM symbol_mentions SEMI JOIN closes USING (symbol)
    WHERE pub_date IS NOT NULL
)
SELECT
    news_id,
    pub_date,
    sentiment,
    mentions.symbol,
    if(earlier.close_time >= pub_date - INTERVAL 24 HOURS, earlier.price, NULL) AS price_before,
    if(later.close_time >= pub_date, later.price, NULL) AS price_after,
    100 * (price_after - price_before) / nullif(price_before, 0) AS change_pct
FROM mentions
ASOF LEFT JOIN closes AS earlier
    ON earlier.symbol = mentions.symbol AND pub_date >= earlier.close_time
ASOF LEFT JOIN closes AS later
    ON later.symbol = mentions.symbol AND day_after >= later.close_time
