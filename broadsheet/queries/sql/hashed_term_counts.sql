SELECT series, issue, para_pos, bucket, term_count FROM {{paragraph_terms}}
