SELECT series, n_paragraphs, leaning, mean_democrat_probability, issue, para_pos, issue_date,
       cleaned_paragraph, democrat_probability, republican_probability
FROM {{routed_paragraphs}}
QUALIFY row_number() OVER (
    PARTITION BY series
    ORDER BY side_probability DESC, issue, para_pos, issue_date, cleaned_paragraph,
             other_probability
) = 1
