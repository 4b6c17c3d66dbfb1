SELECT 'archive' AS stage, count(*) AS n_rows FROM issues
UNION ALL SELECT 'in_year', count(*) FROM {{filter_year}}
UNION ALL SELECT 'catalogued', count(*)
          FROM {{filter_year}} SEMI JOIN {{label_catalog}} USING (series)
UNION ALL SELECT 'labelled', count(*) FROM {{labelled_issues}}
UNION ALL SELECT 'paragraphs', count(*)
          FROM {{labelled_issues}} JOIN {{text_pieces}} ON md5(text) = text_id
UNION ALL SELECT 'kept', count(*) FROM {{clean_paragraphs}}
UNION ALL SELECT 'train', count(*) FROM {{train_paragraphs}}
UNION ALL SELECT 'test', count(*) FROM {{heldout_paragraphs}}
