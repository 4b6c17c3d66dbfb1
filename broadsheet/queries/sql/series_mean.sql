SELECT series, leaning, avg(side_probability) AS series_mean FROM {{routed_paragraphs}} GROUP BY ALL
