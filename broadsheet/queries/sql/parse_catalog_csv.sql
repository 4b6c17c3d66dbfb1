WITH matched AS (
    SELECT line_id,
           regexp_full_match(raw_line, pattern) AS is_ok,
           list_transform(
               [regexp_extract(raw_line, pattern, 1), regexp_extract(raw_line, pattern, 3)],
               lambda field: nullif(
                   if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), ''
               )
           ) AS fields
    FROM (
        SELECT *, replace('^F(?:,F){3},F$', 'F', '("(?:[^"]|"")*"|[^,"]*)') AS pattern
        FROM catalog_lines
    )
    WHERE raw_line NOT IN ('', 'series,title,town,territory,contents')
)
SELECT line_id, if(is_ok, 'ok', 'malformed') AS status, fields[1] AS series, fields[2] AS contents
FROM matched
