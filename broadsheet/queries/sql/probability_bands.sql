SELECT band, count(score) AS n, n / nullif(sum(count(score)) OVER (), 0) AS share
FROM (VALUES ('democratic'), ('republican'), ('between')) bands(band)
LEFT JOIN (
    SELECT democrat_probability AS score,
           CASE WHEN score > 0.7 THEN 'democratic'
                WHEN score < 0.4 THEN 'republican'
                ELSE 'between' END AS band
    FROM scored_paragraphs
) USING (band)
GROUP BY band
