SELECT * EXCLUDE (kind) FROM {{sample_densities}} WHERE kind = 'series'
