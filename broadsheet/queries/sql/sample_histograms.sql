WITH ranges AS (
    SELECT kind, series, if(min(score) = max(score), 0.5, 0)::DOUBLE AS padding,
           min(score) - padding AS lo, max(score) + padding AS hi
    FROM {{score_samples}}
    GROUP BY kind, series
), bins AS (
    SELECT kind, series, bin::INT AS bin, lo + bin * ((hi - lo) / 20) AS lower_edge,
           if(bin = 19, hi, lo + (bin + 1) * ((hi - lo) / 20)) AS upper_edge
    FROM (SELECT *, unnest(range(20)) AS bin FROM ranges)
)
SELECT kind, series, bin, lower_edge, upper_edge,
       count(*) FILTER (score >= lower_edge AND (score < upper_edge OR bin = 19)) AS n
FROM bins JOIN {{score_samples}} USING (kind, series)
GROUP BY ALL
