SELECT *,
       if(leaning = 'democratic', democrat_probability, republican_probability) AS side_probability,
       if(leaning = 'democratic', republican_probability, democrat_probability) AS other_probability
FROM scored_paragraphs JOIN {{series_leaning}} USING (series)
