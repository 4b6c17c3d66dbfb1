SELECT series, year(issue_date)::INT AS issue_year, count(*) AS n_paragraphs,
       avg(democrat_probability) AS mean_democrat_probability,
       if(mean_democrat_probability > 0.5, 'democratic', 'republican') AS leaning
FROM issues JOIN {{scored_pieces}} ON md5(text) = text_id
WHERE series IS NOT NULL
GROUP BY series, issue_year
