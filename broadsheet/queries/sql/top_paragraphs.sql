SELECT row_number() OVER (
           ORDER BY max_prob DESC, series, issue, para_pos, issue_date, cleaned_paragraph,
                    prediction, democrat_probability, republican_probability
       )::INT AS place,
       * EXCLUDE (issue_label, margin)
FROM {{filter_confident}}
QUALIFY place <= 10
