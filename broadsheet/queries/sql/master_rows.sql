-- The cleaned paragraphs with a row number, their words and their side of the split.
SELECT *,
       row_number() OVER () AS row_id,
       regexp_extract_all(cleaned_paragraph, '[A-Za-z0-9_]+') AS words,
       ('0x' || md5('0:' || series)[:8])::BIGINT / 2 ** 32 AS fraction,
       if(fraction < 0.8, 'train', 'test') AS series_side,
       if(series_side = 'train' AND issue_label > 1, 'unused', series_side) AS side
FROM {{clean_paragraphs}}
