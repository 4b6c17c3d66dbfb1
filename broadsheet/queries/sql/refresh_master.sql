SELECT series, issue, para_pos, issue_date, issue_label, cleaned_paragraph
FROM {{upsert_issues}}
JOIN {{merge_catalog_edits}} USING (series)
JOIN {{kept_pieces}} ON md5(text) = text_id
WHERE year(issue_date) = 1869
