WITH ranges AS (
    SELECT kind, series, min(score) AS lo, max(score) AS hi, count(*) AS n,
           stddev_samp(score) * pow(count(*), -0.2) AS h
    FROM {{score_samples}}
    GROUP BY kind, series
    HAVING hi > lo
), grid AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM ranges)
)
SELECT kind, series, point_no, x,
       avg(exp(-pow((x - score) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
       density * any_value(n * (hi - lo) / 20) AS scaled_density
FROM grid JOIN {{score_samples}} USING (kind, series)
GROUP BY kind, series, point_no, x
