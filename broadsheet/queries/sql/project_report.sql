SELECT * EXCLUDE (issue_label, margin) FROM {{export_predictions_csv}}
