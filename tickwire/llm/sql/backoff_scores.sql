WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[\pL\pM\pN]+') AS words FROM documents
), words AS (
    SELECT doc_id, lower(unnest(words)) AS word, generate_subscripts(words, 1) AS place FROM split
), ngrams AS (
    SELECT
        doc_id,
        place,
        word,
        lag(word) OVER reading || ' ' || word AS bigram,
        lag(word, 2) OVER reading || ' ' || lag(word) OVER reading || ' ' || word AS trigram
    FROM words
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), in_other_documents AS (
    SELECT
        doc_id,
        place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS all_words,
        count(word) OVER (PARTITION BY word)
            - count(word) OVER (PARTITION BY word, doc_id) AS unigrams,
        count(bigram) OVER (PARTITION BY bigram)
            - count(bigram) OVER (PARTITION BY bigram, doc_id) AS bigrams,
        count(trigram) OVER (PARTITION BY trigram)
            - count(trigram) OVER (PARTITION BY trigram, doc_id) AS trigrams
    FROM ngrams
), scored AS (
    SELECT
        doc_id,
        unigrams = 0 AS is_unknown,
        CASE
            WHEN trigrams > 0 THEN trigrams / lag(bigrams) OVER reading
            WHEN bigrams > 0 THEN 0.4 ** (least(place, 3) - 2) * bigrams / lag(unigrams) OVER reading
            WHEN unigrams > 0 THEN 0.4 ** (least(place, 3) - 1) * unigrams / all_words
            ELSE 0.4 ** least(place, 3) / greatest(all_words, 1)
        END AS score
    FROM in_other_documents
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id,
    count(score) AS n_words,
    count(*) FILTER (is_unknown) AS unknown_words,
    coalesce(sum(log10(score)), 0) AS log10_score,
    10 ** -avg(log10(score)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
