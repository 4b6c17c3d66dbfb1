SELECT text_id, para_pos, unnest(regexp_extract_all(cleaned_paragraph, '[A-Za-z0-9_]+')) AS word
FROM {{kept_pieces}}
