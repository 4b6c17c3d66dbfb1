SELECT * EXCLUDE (kind) FROM {{sample_histograms}} WHERE kind = 'series'
