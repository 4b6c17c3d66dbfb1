WITH flagged AS (
    SELECT *,
           count(*) OVER (PARTITION BY series, issue, issue_date, text) AS n_copies,
           count(*) OVER (PARTITION BY series, issue) AS n_with_key,
           count(DISTINCT series) OVER (PARTITION BY issue) AS n_series
    FROM issues
), counts AS (
    SELECT count(*) AS total,
           count(*) FILTER (series IS NULL) AS null_series,
           count(*) FILTER (issue IS NULL) AS null_issue,
           count(*) FILTER (issue_date IS NULL) AS null_date,
           count(*) FILTER (text IS NULL) AS null_text,
           count(*) FILTER (n_copies > 1) AS repeated_row,
           count(series || issue) FILTER (n_with_key > 1) AS repeated_key,
           count(issue) FILTER (n_series > 1) AS shared_issue
    FROM flagged
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME finding VALUE n_rows)
