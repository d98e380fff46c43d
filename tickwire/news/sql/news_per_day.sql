-- Articles per day against the mean.
SELECT pub_date::DATE AS news_date, count(*) AS news_count, avg(count(*)) OVER () AS mean_per_day
FROM articles
WHERE pub_date IS NOT NULL
GROUP BY news_date
