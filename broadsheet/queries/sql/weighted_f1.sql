SELECT weighted_f1 FROM {{evaluation_report}}
