SELECT series, issue, para_pos,
       coalesce(array_to_string(list_filter(
           string_split(p.paragraph, ' '),
           lambda piece: piece <> '' AND NOT list_contains(words, piece)
       ), ' '), '') AS paragraph
FROM {{normalize_spacing}} p, (SELECT coalesce(list(word), []) AS words FROM stop_words)
