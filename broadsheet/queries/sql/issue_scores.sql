SELECT series, issue, issue_date,
       count(para_pos) AS n_paragraphs,
       avg(democrat_probability) AS mean_democrat_probability,
       count(*) FILTER (max_prob >= 0.7 AND prediction = 0) AS dem_count,
       count(*) FILTER (max_prob >= 0.7 AND prediction = 1) AS rep_count,
       (dem_count > rep_count)::INT AS majority_vote
FROM (SELECT *, row_number() OVER () AS row_id FROM issues)
LEFT JOIN {{scored_pieces}} ON md5(text) = text_id
GROUP BY row_id, series, issue, issue_date
