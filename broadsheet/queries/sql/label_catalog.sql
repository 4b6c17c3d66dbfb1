SELECT * FROM {{assign_labels}}
WHERE series IS NOT NULL AND metadata NOT IN ('xref', '(no report.)')
