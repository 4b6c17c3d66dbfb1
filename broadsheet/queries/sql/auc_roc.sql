SELECT auc_roc FROM {{evaluation_report}}
