SELECT series, issue, para_pos, issue_date, issue_label, cleaned_paragraph
FROM {{master_rows}}
WHERE side = 'test'
