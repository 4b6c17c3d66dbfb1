SELECT *, (dem_count > rep_count)::INT AS majority_vote FROM {{issue_vote_counts}}
