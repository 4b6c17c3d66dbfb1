SELECT auc_pr FROM {{evaluation_report}}
