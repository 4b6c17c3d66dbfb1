SELECT *,
       ln((dem_count + 1) / (sum(dem_count) OVER () + count(*) OVER ()))
       - ln((rep_count + 1) / (sum(rep_count) OVER () + count(*) OVER ())) AS log_ratio
FROM (
    SELECT word,
           count(*) FILTER (issue_label = 0) AS dem_count,
           count(*) FILTER (issue_label = 1) AS rep_count
    FROM {{word_occurrences}}
    WHERE issue_label IN (0, 1)
    GROUP BY word
)
