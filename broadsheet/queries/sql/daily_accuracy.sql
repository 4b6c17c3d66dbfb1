SELECT scored_at::DATE AS scored_on, count(*) AS n_paragraphs,
       count(*) FILTER (max_prob >= 0.7) AS n_confident,
       count(prediction) FILTER (issue_label IN (0, 1)) AS n_judged,
       avg((prediction = issue_label)::INT) FILTER (issue_label IN (0, 1)) AS accuracy
FROM scored_paragraphs
WHERE scored_at IS NOT NULL
GROUP BY 1
