SELECT delivery_id, para_pos, series, cleaned_paragraph
FROM {{checked_deliveries}} JOIN {{kept_pieces}} ON md5(text) = text_id
WHERE status = 'ok' AND kind = 'put'
