SELECT series, count(*) AS n_paragraphs, count(democrat_probability) AS n_scored,
       avg(democrat_probability) AS mean_democrat_probability,
       if(mean_democrat_probability > 0.5, 'democratic', 'republican') AS leaning
FROM scored_paragraphs
WHERE series IS NOT NULL
GROUP BY series
