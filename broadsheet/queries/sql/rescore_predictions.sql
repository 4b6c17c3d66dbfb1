WITH leads AS (
    SELECT cleaned_paragraph, sum(idf * (republican_weight - democrat_weight)) AS lead
    FROM {{scored_words}} JOIN {{word_buckets}} USING (word) JOIN saved_model USING (bucket)
    GROUP BY ALL
), rescored AS (
    SELECT series, prediction, democrat_probability,
           if(cleaned_paragraph IS NULL, NULL, coalesce(lead, 0)) + coalesce(
               (SELECT republican_weight - democrat_weight FROM saved_model WHERE bucket = -1), 0
           ) AS log_odds
    FROM scored_paragraphs LEFT JOIN leads USING (cleaned_paragraph)
)
SELECT series, count(*) AS n_paragraphs, count(log_odds) AS n_rescored,
       count(*) FILTER (prediction <> (log_odds > 0)::DOUBLE) AS n_flipped,
       avg(democrat_probability) AS old_mean,
       if(old_mean > 0.5, 'democratic', 'republican') AS old_leaning,
       avg(1 / (1 + exp(log_odds))) AS new_mean,
       if(new_mean > 0.5, 'democratic', 'republican') AS new_leaning,
       old_leaning <> new_leaning AS changed_side
FROM rescored
WHERE series IS NOT NULL
GROUP BY series
