WITH texts AS (
    SELECT doc_id, item_id, row_number() OVER () AS text_no,
           coalesce(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ), []) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), words AS (
    SELECT doc_id, item_id, text_no, len(words) AS n_words,
           generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
), windows AS MATERIALIZED (
    SELECT *, list(word) OVER ahead AS next_words
    FROM words
    WINDOW ahead AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), item_windows AS (
    SELECT item_id::VARCHAR AS item, len(next_words) AS width, next_words AS passage
    FROM windows
    WHERE doc_id IS NULL AND width = least(n_words, 10)
), doc_windows AS (
    SELECT doc_id, width, place, next_words[:width] AS passage
    FROM windows, (SELECT DISTINCT width FROM item_windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS hit_place
    FROM doc_windows JOIN item_windows USING (width, passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit_place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
