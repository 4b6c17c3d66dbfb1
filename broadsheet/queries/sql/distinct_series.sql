SELECT DISTINCT series FROM {{clean_paragraphs}}
