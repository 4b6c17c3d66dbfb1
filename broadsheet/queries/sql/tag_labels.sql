-- The label of every list of tags in the catalog or its corrections.
SELECT contents,
       CASE WHEN list_contains(string_split(contents, '; '), 'democratic') THEN 0
            WHEN list_contains(string_split(contents, '; '), 'republican') THEN 1
            WHEN list_contains(string_split(contents, '; '), 'independent') THEN 2
            ELSE 3 END::DOUBLE AS issue_label
FROM (SELECT contents FROM series_catalog UNION SELECT contents FROM catalog_edits)
