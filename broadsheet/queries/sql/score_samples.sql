-- The sets of democratic probabilities whose distribution is reported.
SELECT * FROM (
    SELECT 'all' AS kind, '' AS series, democrat_probability AS score FROM scored_paragraphs
    UNION ALL SELECT 'series', series, democrat_probability FROM scored_paragraphs
    UNION ALL SELECT 'top', '', democrat_probability FROM {{top_paragraphs}}
    UNION ALL SELECT 'mistakes', '', democrat_probability FROM {{find_mistakes}}
)
WHERE series IS NOT NULL AND score IS NOT NULL
