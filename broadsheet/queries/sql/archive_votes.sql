SELECT issue,
       count(*) FILTER (prediction = 0) AS dem_count,
       count(*) FILTER (prediction = 1) AS rep_count,
       (dem_count > rep_count)::INT AS majority_vote
FROM {{score_with_saved_model}}
WHERE max_prob >= 0.7
GROUP BY issue
