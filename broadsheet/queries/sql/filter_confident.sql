SELECT * FROM {{export_predictions_csv}} WHERE max_prob >= 0.7
