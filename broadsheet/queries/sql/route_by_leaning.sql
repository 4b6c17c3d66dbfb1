SELECT series, issue, para_pos, leaning, side_probability,
       avg(side_probability) OVER (PARTITION BY series) AS series_mean
FROM {{routed_paragraphs}}
