SELECT c.series, c.contents AS metadata, t.issue_label
FROM series_catalog c JOIN {{tag_labels}} t ON c.contents IS NOT DISTINCT FROM t.contents
