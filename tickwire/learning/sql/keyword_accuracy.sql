-- Each keyword against the labels of the headlines that hold it.
WITH keywords (keyword, sentiment) AS (
    SELECT unnest(['bull', 'surge', 'rally', 'gain', 'up', 'rise', 'positive']), 'positive'
    UNION ALL
    SELECT unnest(['bear', 'crash', 'fall', 'drop', 'down', 'decline', 'negative']), 'negative'
),
latest AS (
    SELECT news_id, title
    FROM articles
    QUALIFY row_number() OVER (
        PARTITION BY news_id
        ORDER BY process_at DESC, pub_date DESC NULLS LAST, title DESC NULLS LAST
    ) = 1
)
SELECT
    keyword,
    sentiment,
    count(*) AS headline_count,
    count(*) FILTER (label IN ('positive', 'negative', 'neutral')) AS labelled_count,
    count(*) FILTER (label = sentiment) AS agreeing_count,
    100 * agreeing_count / nullif(labelled_count, 0) AS agreeing_pct
FROM latest
JOIN keywords ON contains(lower(title), keyword)
LEFT JOIN headline_labels USING (news_id)
GROUP BY keyword, sentiment
