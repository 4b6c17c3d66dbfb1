SELECT class_label, point_no, threshold,
       if(point_no = 0, 0, tpr) AS point_recall,
       if(point_no = 0, 1, tp / (tp + fp)) AS point_precision
FROM {{roc_curve}}
