SELECT delivery_id, status, issue_date FROM {{checked_deliveries}}
