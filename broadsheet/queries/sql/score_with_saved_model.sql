SELECT series, issue, para_pos, issue_label, margin, prediction, max_prob,
       democrat_probability, republican_probability
FROM {{labelled_issues}} JOIN {{scored_pieces}} ON md5(text) = text_id
