SELECT DISTINCT *,
       try_cast(regexp_extract(
           trim(date_text, ' '), '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ].*)?$', 1
       ) AS DATE) AS written_day,
       if(written_day >= DATE '0001-01-01', written_day, NULL) AS issue_date,
       CASE WHEN series IS NULL OR issue IS NULL THEN 'no_key'
            WHEN coalesce(kind, '') NOT IN ('put', 'withdraw') THEN 'bad_kind'
            WHEN kind = 'put' AND issue_date IS NULL THEN 'bad_date'
            WHEN kind = 'put' AND text IS NULL THEN 'no_text'
            ELSE 'ok' END AS status
FROM issue_deliveries
