SELECT series, issue, para_pos, normalized FROM issues JOIN {{kept_pieces}} ON md5(text) = text_id
