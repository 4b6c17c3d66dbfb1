SELECT bucket, count(*) AS doc_freq,
       ln(((SELECT count(*) FROM {{master_rows}}) + 1) / (count(*) + 1)) AS idf
FROM {{paragraph_terms}}
GROUP BY bucket
