SELECT row_number() OVER (ORDER BY max_prob DESC, series, issue, para_pos) AS place,
       series, issue, para_pos, max_prob
FROM {{filter_confident}}
