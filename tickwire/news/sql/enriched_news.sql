-- Every article with its date parts, lengths and keyword sentiment.
SELECT
    news_id, guid, source, title, link, description, pub_date,
    pub_date::DATE AS pub_date_only,
    categories, created_at, process_at,
    hour(pub_date)::INTEGER AS pub_hour,
    dayofweek(pub_date)::INTEGER AS pub_day_of_week,
    length(title)::INTEGER AS title_length,
    length(description)::INTEGER AS description_length,
    len(categories)::INTEGER AS categories_count,
    CASE
        WHEN regexp_matches(lower(title), 'bull|surge|rally|gain|up|rise|positive')
            THEN 'positive'
        WHEN regexp_matches(lower(title), 'bear|crash|fall|drop|down|decline|negative')
            THEN 'negative'
        ELSE 'neutral'
    END AS sentiment
FROM articles
