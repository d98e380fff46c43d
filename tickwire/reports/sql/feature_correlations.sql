-- The correlation of every feature with every other.
-- uses: symbol_features, feature_names
WITH vectors AS (
    SELECT [
        current_price::DOUBLE, volatility_7d::DOUBLE, total_volume::DOUBLE,
        avg_sentiment_score, total_news::DOUBLE, avg_price_change_pct
    ] AS v
    FROM symbol_features
),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, v[a.place] AS x, v[b.place] AS y
    FROM feature_names AS a
    JOIN feature_names AS b ON true
    LEFT JOIN vectors ON v[a.place] + v[b.place] IS NOT NULL
)
SELECT
    feature_a,
    feature_b,
    count(x) AS symbol_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM pairs
GROUP BY feature_a, feature_b
