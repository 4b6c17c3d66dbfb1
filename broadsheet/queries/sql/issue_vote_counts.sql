SELECT issue,
       count(*) FILTER (prediction = 0) AS dem_count,
       count(*) FILTER (prediction = 1) AS rep_count
FROM {{filter_confident}}
GROUP BY issue
