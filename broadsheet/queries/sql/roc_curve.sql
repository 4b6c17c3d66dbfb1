WITH thresholds AS (
    SELECT DISTINCT class_label, dense_rank() OVER at_or_above AS point_no, score AS threshold,
           count(*) FILTER (issue_label = class_label) OVER at_or_above AS tp,
           count(*) FILTER (issue_label <> class_label) OVER at_or_above AS fp
    FROM {{class_scores}}
    WHERE issue_label IS NOT NULL AND score IS NOT NULL
    WINDOW at_or_above AS (PARTITION BY class_label ORDER BY score DESC)
)
SELECT *,
       tp / nullif(max(tp) OVER (PARTITION BY class_label), 0) AS tpr,
       fp / nullif(max(fp) OVER (PARTITION BY class_label), 0) AS fpr
FROM (SELECT * FROM thresholds UNION SELECT class_label, 0, NULL, 0, 0 FROM thresholds)
