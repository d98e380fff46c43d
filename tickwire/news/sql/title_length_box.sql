-- Box-plot figures of the title length per sentiment.
-- uses: enriched_news
WITH fenced AS (
    SELECT
        sentiment,
        title_length,
        quantile_cont(title_length::DOUBLE, [0.25, 0.5, 0.75]) OVER (PARTITION BY sentiment) AS q,
        title_length BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM enriched_news
    WHERE title_length IS NOT NULL
)
SELECT
    sentiment,
    count(*) AS value_count,
    q[1] AS q1,
    q[2] AS median,
    q[3] AS q3,
    min(title_length) FILTER (inside) AS whisker_low,
    max(title_length) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
GROUP BY sentiment, q
