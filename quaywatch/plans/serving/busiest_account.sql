SELECT account_id FROM positions GROUP BY account_id ORDER BY count(*) DESC, account_id LIMIT 1
