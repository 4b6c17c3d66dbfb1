SELECT *,
       (SELECT count(*) FROM {{find_mistakes}} m WHERE m.issue IS NOT DISTINCT FROM v.issue)
           AS n_mistakes,
       (SELECT count(*) FROM {{top_paragraphs}} t WHERE t.issue IS NOT DISTINCT FROM v.issue)
           AS n_top
FROM {{issue_majority_vote}} v
