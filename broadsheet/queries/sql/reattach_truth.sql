SELECT series, issue, para_pos, prediction, l.issue_label
FROM {{filter_confident}} JOIN {{label_catalog}} l USING (series)
