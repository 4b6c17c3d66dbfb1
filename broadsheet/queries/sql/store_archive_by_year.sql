SELECT year(issue_date)::INT AS issue_year,
       count(*) AS n_rows,
       count(DISTINCT series) AS n_series,
       coalesce(sum(length(text)), 0)::BIGINT AS n_chars
FROM issues
GROUP BY 1
