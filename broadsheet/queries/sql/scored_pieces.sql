-- Every kept paragraph of every distinct text, scored by the stored model.
WITH sums AS (
    SELECT text_id, para_pos,
           sum(idf * democrat_weight) AS democrat_sum,
           sum(idf * republican_weight) AS republican_sum
    FROM {{piece_words}} JOIN {{word_buckets}} USING (word) JOIN saved_model USING (bucket)
    GROUP BY ALL
), margins AS (
    SELECT text_id, para_pos,
           coalesce(democrat_sum, 0)
           + coalesce((SELECT democrat_weight FROM saved_model WHERE bucket = -1), 0) AS other,
           coalesce(republican_sum, 0)
           + coalesce((SELECT republican_weight FROM saved_model WHERE bucket = -1), 0) AS margin
    FROM {{kept_pieces}} LEFT JOIN sums USING (text_id, para_pos)
)
SELECT text_id, para_pos, margin, (margin > other)::DOUBLE AS prediction,
       1 / (1 + exp(-abs(margin - other))) AS max_prob,
       1 / (1 + exp(margin - other)) AS democrat_probability,
       1 / (1 + exp(other - margin)) AS republican_probability
FROM margins
