SELECT series, issue, para_pos, normalized
FROM issues JOIN {{cleaned_pieces}} ON md5(text) = text_id
WHERE NOT any_case
