SELECT * EXCLUDE (account_id) FROM {{portfolio_slices}} WHERE account_id = {{busiest_account}}
