-- Those paragraphs normalized and cleaned, with stop words matched exactly and in any case.
WITH stop AS (
    SELECT false AS any_case, coalesce(list(word), []) AS words FROM stop_words
    UNION ALL
    SELECT true, coalesce(list(lower(word)), []) FROM stop_words
), normalized AS (
    SELECT text_id, para_pos, any_case, is_blank,
           if(is_blank, paragraph, coalesce(lower(array_to_string(list_filter(
               string_split(long_words, ' '),
               lambda piece: piece <> ''
                   AND NOT list_contains(words, if(any_case, lower(piece), piece))
           ), ' ')), '')) AS normalized
    FROM {{text_pieces}}, stop
)
SELECT text_id, para_pos, any_case, normalized,
       regexp_matches(normalized, '[ \t-\r]') AS is_kept,
       coalesce(array_to_string(
           [trim(phrase, ' ') || ', ' FOR phrase IN string_split(normalized, ',')
            IF trim(phrase, ' ') <> '' AND NOT is_blank],
           ''
       ), '') AS cleaned_paragraph
FROM normalized
