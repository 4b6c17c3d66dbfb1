WITH dated AS (
    SELECT series, date_trunc('month', issue_date)::DATE AS month_start, democrat_probability
    FROM scored_paragraphs
    WHERE series IS NOT NULL AND issue_date IS NOT NULL AND democrat_probability IS NOT NULL
), months AS (
    SELECT series, month_start, count(*) AS n_paragraphs,
           avg(democrat_probability) AS mean_democrat_probability
    FROM dated
    GROUP BY ALL
)
SELECT *,
       (SELECT avg(democrat_probability)
        FROM dated d
        WHERE d.series = m.series
          AND date_diff('month', d.month_start, m.month_start) BETWEEN 0 AND 2
       ) AS trailing_mean
FROM months m
