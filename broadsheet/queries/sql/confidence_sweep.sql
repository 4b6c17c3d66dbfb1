WITH taken AS (
    SELECT max_prob, prediction = issue_label AS is_correct
    FROM scored_paragraphs
    WHERE issue_label IN (0, 1) AND prediction + max_prob IS NOT NULL
)
SELECT cutoff_pct::INT AS cutoff_pct, count(max_prob) AS n_kept,
       count(max_prob) / nullif((SELECT count(*) FROM taken), 0) AS coverage,
       avg(is_correct::INT) AS accuracy
FROM range(50, 100, 5) cutoffs(cutoff_pct) LEFT JOIN taken ON max_prob >= cutoff_pct / 100
GROUP BY 1
