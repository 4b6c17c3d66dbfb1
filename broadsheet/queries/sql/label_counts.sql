SELECT side, issue_label, count(*) AS n_paragraphs
FROM {{master_rows}}
WHERE side <> 'unused'
GROUP BY side, issue_label
