WITH days AS (
    SELECT series, issue_date, (avg(prediction) > 0.5)::DOUBLE AS winner_label
    FROM {{filter_confident}}
    WHERE series IS NOT NULL AND issue_date IS NOT NULL
    GROUP BY series, issue_date
    HAVING avg(prediction) <> 0.5
), islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY series ORDER BY issue_date)
           - row_number() OVER (PARTITION BY series, winner_label ORDER BY issue_date) AS island
    FROM days
)
SELECT series, row_number() OVER (PARTITION BY series ORDER BY min(issue_date))::INT AS run_no,
       winner_label, min(issue_date) AS first_date, max(issue_date) AS last_date, count(*) AS n_days
FROM islands
GROUP BY series, winner_label, island
