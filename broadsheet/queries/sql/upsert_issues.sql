SELECT series, issue, issue_date, text, 'archive' AS origin
FROM issues ANTI JOIN {{deciding_deliveries}} USING (series, issue)
UNION ALL
SELECT series, issue, issue_date, text, 'delivery' FROM {{delivered_issues}}
