WITH taken AS (
    SELECT issue_label, prediction, margin
    FROM scored_paragraphs
    WHERE issue_label + prediction + margin IS NOT NULL
), thresholds AS (
    SELECT DISTINCT margin,
           count(*) FILTER (issue_label > 0) OVER at_or_above
               / nullif(count(*) FILTER (issue_label > 0) OVER (), 0) AS recall,
           count(*) FILTER (issue_label = 0) OVER at_or_above
               / nullif(count(*) FILTER (issue_label = 0) OVER (), 0) AS fpr,
           avg((issue_label > 0)::INT) OVER at_or_above AS prec
    FROM taken
    WINDOW at_or_above AS (ORDER BY margin DESC)
), trapezoids AS (
    SELECT (fpr - lag(fpr, 1, 0) OVER w) * (recall + lag(recall, 1, 0) OVER w) / 2 AS roc,
           (recall - lag(recall, 1, 0) OVER w) * (prec + lag(prec, 1, prec) OVER w) / 2 AS pr
    FROM thresholds
    WINDOW w AS (ORDER BY margin DESC)
), classes AS (
    SELECT count(*) AS n_true,
           count(*) FILTER (prediction = issue_label) AS n_correct,
           (SELECT count(*) FROM taken p WHERE p.prediction = t.issue_label) AS n_predicted
    FROM taken t
    GROUP BY issue_label
), ratios AS (
    SELECT *, if(n_predicted = 0, 0, n_correct / n_predicted) AS prec, n_correct / n_true AS recall
    FROM classes
)
SELECT (SELECT count(*) FROM taken) AS n,
       (SELECT sum(roc) FROM trapezoids) AS auc_roc,
       (SELECT sum(pr) FROM trapezoids WHERE roc IS NOT NULL) AS auc_pr,
       sum(n_correct) / sum(n_true) AS accuracy,
       sum(n_true * prec) / sum(n_true) AS weighted_precision,
       sum(n_true * recall) / sum(n_true) AS weighted_recall,
       sum(n_true * if(n_correct = 0, 0, 2 * prec * recall / (prec + recall))) / sum(n_true)
           AS weighted_f1
FROM ratios
