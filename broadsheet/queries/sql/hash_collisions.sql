SELECT bucket, count(*) AS n_words, sum(n)::BIGINT AS n_occurrences,
       first(word ORDER BY n DESC, word) AS top_word, max(n) AS top_occurrences
FROM (SELECT word, count(*) AS n FROM {{word_occurrences}} GROUP BY word)
JOIN {{word_buckets}} USING (word)
GROUP BY bucket
HAVING count(*) > 1
