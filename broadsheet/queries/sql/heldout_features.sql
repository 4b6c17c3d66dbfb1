SELECT series, issue, para_pos, bucket,
       term_count * ln(
           ((SELECT count(*) FROM {{train_paragraphs}}) + 1) / (coalesce(doc_freq, 0) + 1)
       ) AS weight,
       doc_freq IS NULL AS unseen
FROM {{paragraph_terms}}
LEFT JOIN (
    SELECT bucket, count(*) AS doc_freq FROM {{paragraph_terms}} WHERE side = 'train' GROUP BY 1
) USING (bucket)
WHERE side = 'test'
