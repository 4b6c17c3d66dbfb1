SELECT weighted_recall FROM {{evaluation_report}}
