WITH contributions AS (
    SELECT series, word, n_occurrences,
           n_occurrences * idf * (democrat_weight - republican_weight) AS contribution
    FROM (SELECT series, word, count(*) AS n_occurrences FROM {{word_occurrences}} GROUP BY ALL)
    JOIN {{word_buckets}} USING (word)
    JOIN saved_model USING (bucket)
)
SELECT series,
       row_number() OVER (PARTITION BY series ORDER BY abs(contribution) DESC, word)::INT AS place,
       word, n_occurrences, contribution
FROM contributions
WHERE contribution <> 0
QUALIFY place <= 5
