-- Three votes per symbol, and what follows from them.
-- uses: daily_bars, market_overview, symbol_mentions
WITH today AS (SELECT max(trade_date) AS today FROM daily_bars),
activity AS (
    SELECT symbol, daily_volume / nullif(avg(daily_volume) OVER earlier, 0) AS volume_ratio
    FROM daily_bars
    WINDOW earlier AS (
        PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
),
tone AS (
    SELECT
        symbol,
        count(*) FILTER (sentiment = 'positive') - count(*) FILTER (sentiment = 'negative') AS net
    FROM symbol_mentions, today
    WHERE pub_date_only BETWEEN today - 6 AND today
    GROUP BY symbol
),
verdicts AS (
    SELECT
        symbol,
        last_update_date,
        current_price,
        trend_indicator,
        CASE WHEN volatility_7d > 5 THEN 'high' WHEN volatility_7d > 3 THEN 'medium' ELSE 'low' END
            AS risk_band,
        volume_ratio,
        coalesce(net, 0) AS news_score,
        CASE trend_indicator WHEN 'uptrend' THEN 1 WHEN 'downtrend' THEN -1 ELSE 0 END
            + if(volume_ratio > 1, sign(coalesce(daily_change_pct, 0)), 0)
            + sign(news_score) AS score,
        CASE
            WHEN last_update_date < today - 3 THEN ['hold', 'no recent trading']
            WHEN score <= -2 THEN ['sell', 'most signals point down']
            WHEN score >= if(risk_band = 'high', 3, 2) THEN ['buy', 'most signals point up']
            WHEN score = 2 THEN ['hold', 'too volatile to buy on two signals']
            ELSE ['hold', 'signals are weak or mixed']
        END AS verdict
    FROM market_overview JOIN activity USING (symbol) LEFT JOIN tone USING (symbol), today
)
SELECT * EXCLUDE (verdict), verdict[1] AS advice, verdict[2] AS reason FROM verdicts
