SELECT * FROM {{scan_issues}} WHERE year(issue_date) = 1869
