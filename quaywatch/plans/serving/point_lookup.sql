SELECT * FROM {{known_positions}}
WHERE account_id = {{busiest_account}} AND trade_date = DATE '2026-03-31' AND rank_no <= 200
