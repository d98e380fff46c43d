-- How often sentiment and price agree.
-- uses: news_impact
SELECT
    count(*) AS total_rows,
    count(*) FILTER (sentiment_price_correlation = 'positive_correlation') AS positive_rows,
    count(*) FILTER (sentiment_price_correlation = 'negative_correlation') AS negative_rows,
    count(*) FILTER (sentiment_price_correlation = 'no_correlation') AS unrelated_rows,
    100 * positive_rows / nullif(total_rows, 0) AS positive_pct,
    100 * negative_rows / nullif(total_rows, 0) AS negative_pct,
    100 * unrelated_rows / nullif(total_rows, 0) AS unrelated_pct,
    positive_rows > total_rows / 2 AS mostly_agrees
FROM news_impact
