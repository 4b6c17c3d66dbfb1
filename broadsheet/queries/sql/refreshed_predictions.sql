SELECT series, issue, para_pos, prediction, max_prob, democrat_probability
FROM {{upsert_issues}}
JOIN {{merge_catalog_edits}} USING (series)
JOIN {{scored_pieces}} ON md5(text) = text_id
WHERE year(issue_date) = 1869
