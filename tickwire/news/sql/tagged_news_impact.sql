-- Each bar beside that day's articles about its symbol.
-- uses: daily_bars, symbol_mentions
SELECT
    symbol,
    trade_date,
    count(*) AS news_count,
    count(*) FILTER (sentiment = 'positive') - count(*) FILTER (sentiment = 'negative')
        AS sentiment_score,
    price_change_pct,
    CASE sign(sentiment_score) * sign(price_change_pct)
        WHEN 1 THEN 'positive_correlation'
        WHEN -1 THEN 'negative_correlation'
        ELSE 'no_correlation'
    END AS sentiment_price_correlation
FROM daily_bars JOIN symbol_mentions USING (symbol)
WHERE pub_date_only = trade_date
GROUP BY symbol, trade_date, price_change_pct
