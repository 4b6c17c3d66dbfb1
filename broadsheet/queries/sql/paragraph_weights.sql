SELECT t.*, term_count * idf AS weight FROM {{paragraph_terms}} t JOIN {{bucket_idf}} USING (bucket)
