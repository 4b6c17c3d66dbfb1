SELECT series,
       min(l.issue_label) AS issue_label,
       first(l.metadata ORDER BY l.issue_label, l.metadata) AS metadata,
       count(*) AS n_entries,
       count(DISTINCT l.issue_label) > 1 AS conflicting
FROM {{label_catalog}} l
GROUP BY series
