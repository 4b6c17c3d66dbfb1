SELECT bin::INT AS bin, count(democrat_probability) AS n,
       avg(democrat_probability) AS mean_probability, avg(1 - issue_label) AS democratic_share
FROM range(10) bins(bin)
LEFT JOIN (
    SELECT *, least(floor(10 * democrat_probability), 9) AS bin
    FROM scored_paragraphs
    WHERE issue_label IN (0, 1) AND democrat_probability IS NOT NULL
) USING (bin)
GROUP BY 1
