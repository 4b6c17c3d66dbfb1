WITH sums AS (
    SELECT row_id, sum(weight) AS weights, sum(bucket * weight) AS moments
    FROM {{paragraph_weights}}
    GROUP BY row_id
), described AS (
    SELECT DISTINCT ON (series, issue_label, cleaned_paragraph)
           series, issue_label, cleaned_paragraph, side,
           coalesce(array_to_string(words, ' '), '') AS joined_words,
           coalesce(weights, 0) AS weight_sum, coalesce(moments, 0) AS bucket_sum
    FROM {{master_rows}} LEFT JOIN sums USING (row_id)
), scored AS (
    SELECT side, series, issue, para_pos, issue_date, metadata, issue_label, cleaned_paragraph,
           joined_words AS words, weight_sum, bucket_sum,
           margin, prediction, max_prob, democrat_probability, republican_probability
    FROM (SELECT *, md5(text) AS text_id FROM issues WHERE year(issue_date) = 1869)
    JOIN {{label_catalog}} USING (series)
    JOIN {{kept_pieces}} USING (text_id)
    JOIN {{scored_pieces}} USING (text_id, para_pos)
    JOIN described USING (series, issue_label, cleaned_paragraph)
), unscored AS (
    SELECT * EXCLUDE (margin, prediction, max_prob, democrat_probability, republican_probability)
    FROM scored
)
SELECT 'predictions' AS stage, * EXCLUDE (side) FROM scored
UNION ALL BY NAME
SELECT 'master' AS stage, * EXCLUDE (side) FROM unscored
UNION ALL BY NAME
SELECT side AS stage, * EXCLUDE (side) FROM unscored WHERE side <> 'unused'
