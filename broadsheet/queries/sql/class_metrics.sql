SELECT *,
       if(n_correct = 0, 0, n_correct / n_predicted) AS class_precision,
       if(n_correct = 0, 0, n_correct / n_true) AS class_recall,
       if(n_correct = 0, 0, 2 / (1 / class_precision + 1 / class_recall)) AS class_f1
FROM (
    SELECT issue_label AS class_label,
           sum(n)::BIGINT AS n_true,
           (SELECT sum(n) FROM {{confusion_matrix}} p WHERE p.prediction = t.issue_label)::BIGINT
               AS n_predicted,
           sum(n) FILTER (prediction = issue_label)::BIGINT AS n_correct
    FROM {{confusion_matrix}} t
    GROUP BY issue_label
)
