SELECT series, issue, para_pos, paragraph FROM issues JOIN {{text_pieces}} ON md5(text) = text_id
