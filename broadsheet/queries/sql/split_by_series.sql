SELECT series, series_side AS side, count(*) AS n_paragraphs,
       count(*) FILTER (m.side <> 'unused') AS n_kept
FROM {{master_rows}} m
GROUP BY series, series_side
