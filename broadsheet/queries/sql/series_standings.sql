SELECT series, n_paragraphs, mean_democrat_probability, leaning, issue, para_pos, side_probability
FROM {{routed_paragraphs}}
QUALIFY row_number() OVER (PARTITION BY series ORDER BY side_probability DESC, issue, para_pos) = 1
