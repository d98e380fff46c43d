-- The strong and moderate pairs, and those of sentiment with price.
-- uses: feature_correlations, feature_names
SELECT
    feature_a,
    feature_b,
    r,
    CASE
        WHEN r IS NULL THEN 'undefined'
        WHEN abs(r) > 0.5 THEN 'strong'
        WHEN abs(r) > 0.3 THEN 'moderate'
        ELSE 'weak'
    END AS strength
FROM feature_correlations
JOIN feature_names AS a ON a.feature = feature_a
JOIN feature_names AS b ON b.feature = feature_b
WHERE a.place < b.place AND (
    abs(r) > 0.3
    OR (feature_a = 'current_price' AND feature_b = 'avg_sentiment_score')
    OR (feature_a = 'avg_sentiment_score' AND feature_b = 'avg_price_change_pct')
)
