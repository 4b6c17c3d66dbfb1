WITH paragraphs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, text_id, para_pos
    FROM {{upsert_issues}}
    JOIN {{label_catalog}} USING (series)
    JOIN {{kept_pieces}} ON md5(text) = text_id
    WHERE year(issue_date) = 1869
), recount AS (
    SELECT bucket, count(DISTINCT row_id) AS n
    FROM paragraphs
    JOIN {{piece_words}} USING (text_id, para_pos)
    JOIN {{word_buckets}} USING (word)
    GROUP BY bucket
)
SELECT bucket, coalesce(stored.doc_freq, 0) AS old_doc_freq, coalesce(n, 0) AS doc_freq,
       ln(((SELECT count(*) FROM paragraphs) + 1) / (coalesce(n, 0) + 1)) AS idf
FROM {{bucket_idf}} stored FULL JOIN recount USING (bucket)
