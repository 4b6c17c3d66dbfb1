SELECT accuracy FROM {{evaluation_report}}
