-- The features with their places.
SELECT
    unnest([
        'current_price', 'volatility_7d', 'total_volume',
        'avg_sentiment_score', 'total_news', 'avg_price_change_pct'
    ]) AS feature,
    unnest([1, 2, 3, 4, 5, 6]) AS place
