SELECT series, contents FROM series_catalog WHERE contents NOT IN ('xref', '(no report.)')
