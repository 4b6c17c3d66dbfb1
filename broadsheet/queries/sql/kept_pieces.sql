SELECT text_id, para_pos, normalized, cleaned_paragraph
FROM {{cleaned_pieces}}
WHERE is_kept AND NOT any_case
