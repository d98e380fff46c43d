-- The articles of each feed, and of each sentiment in it, on each day up to the table's last.
-- uses: enriched_news
WITH dated AS (
    SELECT [source, unnest([sentiment, 'all'])] AS series, process_at::DATE AS bucket_date
    FROM enriched_news
),
spans AS (
    SELECT series, min(bucket_date) AS first_date, max(max(bucket_date)) OVER () AS last_date
    FROM dated
    GROUP BY series
),
calendar AS (
    SELECT series, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS day
    FROM spans
)
SELECT calendar.series, day AS bucket_date, count(dated.bucket_date) AS metric_value
FROM calendar
LEFT JOIN dated ON dated.series IS NOT DISTINCT FROM calendar.series AND dated.bucket_date = day
GROUP BY calendar.series, day
