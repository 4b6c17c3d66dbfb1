SELECT cleaned_paragraph,
       unnest(regexp_extract_all(lower(cleaned_paragraph), '[a-z0-9_]+')) AS word
FROM (SELECT DISTINCT cleaned_paragraph FROM scored_paragraphs)
