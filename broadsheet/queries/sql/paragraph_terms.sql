SELECT row_id, series, issue, para_pos, issue_label, side, bucket, count(*) AS term_count
FROM {{word_occurrences}} JOIN {{word_buckets}} USING (word)
GROUP BY ALL
