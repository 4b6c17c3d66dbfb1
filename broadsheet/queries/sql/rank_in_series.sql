SELECT series,
       row_number() OVER (
           PARTITION BY series ORDER BY side_probability DESC, issue, para_pos
       ) AS place,
       * EXCLUDE (series)
FROM {{route_by_leaning}}
