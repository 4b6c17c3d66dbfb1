SELECT *,
       CASE WHEN n_issue_rows = 0 THEN 'no_issues'
            WHEN n_catalog_rows = 0 THEN 'uncatalogued'
            WHEN n_label_rows = 0 THEN 'placeholder'
            WHEN n_label_rows > 1 THEN 'multiplied'
            ELSE 'ok' END AS status
FROM (
    SELECT series,
           (SELECT count(*) FROM {{filter_year}} i WHERE i.series = k.series) AS n_issue_rows,
           (SELECT count(*) FROM series_catalog c WHERE c.series = k.series) AS n_catalog_rows,
           (SELECT count(*) FROM {{label_catalog}} l WHERE l.series = k.series) AS n_label_rows
    FROM (SELECT series FROM {{filter_year}} UNION SELECT series FROM series_catalog) k
    WHERE series IS NOT NULL
)
