SELECT series, issue, para_pos,
       coalesce(array_to_string(m.words, ' '), '') AS words,
       len(m.words)::INT AS n_words
FROM {{master_rows}} m
