WITH deciding AS (
    SELECT *
    FROM catalog_edits
    WHERE series IS NOT NULL AND kind IN ('put', 'withdraw')
    QUALIFY row_number() OVER (PARTITION BY series ORDER BY edited_at DESC, edit_id DESC) = 1
), merged AS (
    SELECT series, contents, 'catalog' AS origin
    FROM series_catalog ANTI JOIN deciding USING (series)
    UNION ALL
    SELECT series, contents, 'edit' FROM deciding WHERE kind = 'put'
)
SELECT series, contents AS metadata, issue_label, origin
FROM merged JOIN {{tag_labels}} USING (contents)
WHERE series IS NOT NULL AND contents NOT IN ('xref', '(no report.)')
