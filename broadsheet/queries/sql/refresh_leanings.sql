WITH earlier AS (
    SELECT series, count(*) AS n_earlier,
           if(avg(democrat_probability) > 0.5, 'democratic', 'republican') AS old_leaning
    FROM {{score_with_saved_model}}
    GROUP BY series
), later AS (
    SELECT series, count(*) AS n_later,
           count(*) FILTER (max_prob >= 0.7 AND prediction = 0) AS n_democratic,
           count(*) FILTER (max_prob >= 0.7 AND prediction = 1) AS n_republican,
           avg(democrat_probability) AS mean_democrat_probability,
           if(mean_democrat_probability > 0.5, 'democratic', 'republican') AS leaning
    FROM {{refreshed_predictions}}
    GROUP BY series
)
SELECT series, coalesce(n_earlier, 0) AS old_n_paragraphs, old_leaning,
       coalesce(n_later, 0) AS n_paragraphs, coalesce(n_democratic, 0) AS dem_count,
       coalesce(n_republican, 0) AS rep_count, mean_democrat_probability, leaning
FROM earlier FULL JOIN later USING (series)
