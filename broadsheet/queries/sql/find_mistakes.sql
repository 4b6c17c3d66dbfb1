SELECT series, issue, para_pos, cleaned_paragraph, prediction, max_prob, democrat_probability,
       republican_probability, l.issue_label
FROM {{filter_confident}} JOIN {{label_catalog}} l USING (series)
WHERE prediction IS DISTINCT FROM l.issue_label
