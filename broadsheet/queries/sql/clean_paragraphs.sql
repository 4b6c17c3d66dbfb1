SELECT series, issue, para_pos, issue_date, issue_label, cleaned_paragraph
FROM {{labelled_issues}} JOIN {{kept_pieces}} ON md5(text) = text_id
