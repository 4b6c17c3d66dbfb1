WITH counts AS (
    SELECT bucket,
           sum(term_count) FILTER (issue_label = 0) AS dem_count,
           sum(term_count) FILTER (issue_label = 1) AS rep_count
    FROM {{paragraph_terms}}
    WHERE side = 'train'
    GROUP BY bucket
), evidence AS (
    SELECT row_id,
           sum(term_count * (
               ln((coalesce(rep_count, 0) + 1)
                  / (SELECT coalesce(sum(rep_count), 0) + 262144 FROM counts))
               - ln((coalesce(dem_count, 0) + 1)
                    / (SELECT coalesce(sum(dem_count), 0) + 262144 FROM counts))
           )) AS evidence
    FROM {{paragraph_terms}} LEFT JOIN counts USING (bucket)
    GROUP BY row_id
), priors AS (
    SELECT (count(*) FILTER (issue_label = 1) + 1) / (count(*) FILTER (issue_label = 0) + 1) AS odds
    FROM {{train_paragraphs}}
)
SELECT series, issue, para_pos, issue_label,
       coalesce(evidence.evidence, 0) + ln(odds) AS log_odds,
       (log_odds > 0)::DOUBLE AS prediction
FROM {{master_rows}} LEFT JOIN evidence USING (row_id), priors
WHERE side = 'test'
