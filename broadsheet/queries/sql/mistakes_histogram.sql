SELECT * EXCLUDE (kind, series) FROM {{sample_histograms}} WHERE kind = 'mistakes'
