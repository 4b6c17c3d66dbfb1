SELECT series, issue, para_pos, issue_date, issue_label, cleaned_paragraph
FROM issues
JOIN {{resolve_catalog}} USING (series)
JOIN {{cleaned_pieces}} ON md5(text) = text_id
WHERE any_case AND is_kept AND cleaned_paragraph <> ''
