SELECT series, issue, para_pos, issue_label, prediction,
       unnest([0, 1])::DOUBLE AS class_label,
       unnest([democrat_probability, republican_probability]) AS score
FROM scored_paragraphs
