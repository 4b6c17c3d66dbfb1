SELECT series, issue, para_pos, long_words AS paragraph
FROM issues JOIN {{text_pieces}} ON md5(text) = text_id
