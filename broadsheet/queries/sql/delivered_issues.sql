SELECT series, issue, delivery_id, issue_date, text FROM {{deciding_deliveries}} WHERE kind = 'put'
