SELECT * EXCLUDE (n_paragraphs) FROM {{series_exemplar}}
