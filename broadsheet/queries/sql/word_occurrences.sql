SELECT row_id, series, issue, para_pos, issue_label, side, unnest(words) AS word
FROM {{master_rows}}
