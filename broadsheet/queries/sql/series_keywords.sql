WITH weighted AS (
    SELECT series, word, n_occurrences,
           n_occurrences * ln(((SELECT count(*) FROM {{master_rows}}) + 1) / (doc_freq + 1))
               AS weight
    FROM (SELECT series, word, count(*) AS n_occurrences FROM {{word_occurrences}} GROUP BY ALL)
    JOIN (SELECT word, count(DISTINCT row_id) AS doc_freq FROM {{word_occurrences}} GROUP BY word)
    USING (word)
)
SELECT series, row_number() OVER (PARTITION BY series ORDER BY weight DESC, word)::INT AS place,
       word, n_occurrences, weight
FROM weighted
QUALIFY place <= 10
