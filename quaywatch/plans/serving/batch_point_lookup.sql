SELECT r.request_id, p.*
FROM (SELECT DISTINCT * FROM lookup_requests) r
JOIN {{known_positions}} p ON p.account_id = r.account_id AND p.trade_date = r.trade_date AND p.rank_no <= 200
