SELECT series, mean_democrat_probability, leaning, issue_label AS catalog_label,
       CASE WHEN issue_label IS NULL THEN 'unlabelled'
            WHEN issue_label > 1 THEN 'no_party_tag'
            WHEN (issue_label = 0) = (leaning = 'democratic') THEN 'agrees'
            ELSE 'contradicts' END AS verdict
FROM {{series_leaning}} LEFT JOIN {{resolve_catalog}} USING (series)
WHERE mean_democrat_probability IS NOT NULL
