WITH taken AS (
    SELECT *
    FROM scored_paragraphs
    WHERE issue_label IN (0, 1) AND series || issue IS NOT NULL
      AND prediction + democrat_probability IS NOT NULL
), units AS (
    SELECT 'paragraph' AS unit, issue_label, prediction AS decision FROM taken
    UNION ALL
    SELECT 'issue', issue_label,
           (nullif(avg(prediction) FILTER (max_prob >= 0.7), 0.5) > 0.5)::DOUBLE
    FROM taken GROUP BY series, issue, issue_label
    UNION ALL
    SELECT 'series', issue_label, (avg(democrat_probability) <= 0.5)::DOUBLE
    FROM taken GROUP BY series, issue_label
)
SELECT unit, count(issue_label) AS n_units, count(decision) AS n_decided,
       count(*) FILTER (decision = issue_label) AS n_correct,
       n_correct / nullif(n_decided, 0) AS accuracy
FROM (VALUES ('paragraph'), ('issue'), ('series')) levels(unit) LEFT JOIN units USING (unit)
GROUP BY unit
