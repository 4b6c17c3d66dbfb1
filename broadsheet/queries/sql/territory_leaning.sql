SELECT territory, count(*) AS n_series, count(*) FILTER (leaning = 'democratic') AS n_democratic,
       sum(n_paragraphs)::BIGINT AS n_paragraphs, avg(mean_democrat_probability) AS mean_of_series
FROM {{series_leaning}}
LEFT JOIN (SELECT DISTINCT series, territory FROM series_catalog) USING (series)
GROUP BY territory
