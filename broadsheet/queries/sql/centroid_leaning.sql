WITH parties AS (
    SELECT bucket,
           sum(weight * (issue_label = 0)::INT) AS democratic,
           sum(weight * (issue_label = 1)::INT) AS republican
    FROM {{paragraph_weights}}
    WHERE side = 'train'
    GROUP BY bucket
), cosines AS (
    SELECT series,
           sum(weight * coalesce(democratic, 0)) / nullif(
               sqrt(sum(weight ** 2) * (SELECT sum(democratic ** 2) FROM parties)), 0
           ) AS democratic_cosine,
           sum(weight * coalesce(republican, 0)) / nullif(
               sqrt(sum(weight ** 2) * (SELECT sum(republican ** 2) FROM parties)), 0
           ) AS republican_cosine
    FROM (SELECT series, bucket, sum(weight) AS weight FROM {{paragraph_weights}} GROUP BY ALL)
    LEFT JOIN parties USING (bucket)
    GROUP BY series
)
SELECT series, side, democratic_cosine, republican_cosine
FROM {{split_by_series}} LEFT JOIN cosines USING (series)
