SELECT weighted_precision FROM {{evaluation_report}}
