WITH taken AS (
    SELECT issue_label, prediction FROM scored_paragraphs WHERE issue_label + prediction IS NOT NULL
), classes AS (
    SELECT issue_label AS code FROM taken UNION SELECT prediction FROM taken
)
SELECT a.code AS issue_label, b.code AS prediction,
       (SELECT count(*) FROM taken t WHERE t.issue_label = a.code AND t.prediction = b.code) AS n
FROM classes a, classes b
