SELECT * EXCLUDE (kind, series) FROM {{sample_densities}} WHERE kind = 'all'
