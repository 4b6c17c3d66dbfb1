-- The paragraphs of every distinct text, archived or delivered, after each step of cleaning.
WITH pieces AS (
    SELECT md5(text) AS text_id,
           (generate_subscripts(string_split(text, repeat(chr(10), 2)), 1) - 1)::INT AS para_pos,
           unnest(string_split(text, repeat(chr(10), 2))) AS paragraph
    FROM (SELECT text FROM issues UNION SELECT text FROM issue_deliveries)
), spaced AS (
    SELECT *,
           regexp_full_match(paragraph, '[\t-\r\x1c-\x1f\x85\p{Z}]*') AS is_blank,
           trim(regexp_replace(
               regexp_replace(paragraph, '[^\p{L}\p{N}_,]+', ' ', 'g'), ' ?, ?', ',', 'g'
           ), ' ') AS spaced
    FROM pieces
)
SELECT *,
       coalesce(array_to_string(regexp_extract_all(spaced, '[^ ,]{4,}|[ ,]'), ''), '') AS long_words
FROM spaced
