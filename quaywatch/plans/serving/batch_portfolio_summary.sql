SELECT * FROM {{portfolio_slices}} WHERE account_id IN (SELECT account_id FROM lookup_requests)
