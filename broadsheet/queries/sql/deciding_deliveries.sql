SELECT *
FROM {{checked_deliveries}}
WHERE status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY series, issue ORDER BY delivered_at DESC, delivery_id DESC
) = 1
