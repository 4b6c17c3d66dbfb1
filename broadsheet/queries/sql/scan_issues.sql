SELECT series, issue, issue_date, text FROM issues
