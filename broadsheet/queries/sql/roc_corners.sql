SELECT *
FROM {{roc_curve}}
WINDOW curve AS (PARTITION BY class_label ORDER BY point_no)
QUALIFY point_no < 2
     OR lead(tp) OVER curve - 2 * tp + lag(tp) OVER curve IS DISTINCT FROM 0
     OR lead(fp) OVER curve - 2 * fp + lag(fp) OVER curve IS DISTINCT FROM 0
