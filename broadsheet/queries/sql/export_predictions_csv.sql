SELECT series, issue, para_pos, issue_date, issue_label, cleaned_paragraph, margin, prediction,
       max_prob, democrat_probability, republican_probability
FROM scored_paragraphs
