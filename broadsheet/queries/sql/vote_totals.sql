SELECT majority_vote, count(*) AS n_issues,
       sum(dem_count)::BIGINT AS total_dem_count, sum(rep_count)::BIGINT AS total_rep_count
FROM {{issue_majority_vote}}
GROUP BY majority_vote
