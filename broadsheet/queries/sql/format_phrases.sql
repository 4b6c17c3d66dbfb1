SELECT series, issue, para_pos, cleaned_paragraph
FROM issues JOIN {{kept_pieces}} ON md5(text) = text_id
