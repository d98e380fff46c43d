-- The frequency and share of each label.
-- uses: enriched_news, market_overview, news_impact
SELECT
    subject,
    label,
    count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY subject) AS share_pct,
    row_number() OVER (PARTITION BY subject ORDER BY count(*) DESC, label)::INTEGER AS position
FROM (
    SELECT 'sentiment' AS subject, sentiment AS label FROM enriched_news
    UNION ALL
    SELECT 'trend', trend_indicator FROM market_overview
    UNION ALL
    SELECT 'agreement', sentiment_price_correlation FROM news_impact
)
GROUP BY subject, label
