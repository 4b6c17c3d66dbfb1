SELECT series, issue, para_pos, issue_date, issue_label, cleaned_paragraph, side,
       len(words)::INT AS n_words, coalesce(weights, 0) AS weight_sum
FROM {{master_rows}}
LEFT JOIN (
    SELECT row_id, sum(weight) AS weights FROM {{paragraph_weights}} GROUP BY row_id
) USING (row_id)
