SELECT series, contents FROM series_catalog WHERE series IS NOT NULL
