WITH requests AS (SELECT DISTINCT * FROM lookup_requests)
SELECT
    request_id, 'POINT_LOOKUP' AS query_type, count(position_id) AS result_rows,
    sum(market_value)::DECIMAL(24, 2) AS total_market_value, sum(unrealized_pnl)::DECIMAL(24, 2) AS total_pnl
FROM requests LEFT JOIN {{batch_point_lookup}} USING (request_id)
WHERE mix_draw <= 70
GROUP BY request_id
UNION ALL
SELECT
    request_id, 'PORTFOLIO_AGG', count(rank_no), sum(total_market_value)::DECIMAL(24, 2), sum(total_pnl)::DECIMAL(24, 2)
FROM requests LEFT JOIN {{portfolio_slices}} USING (account_id)
WHERE mix_draw > 70
GROUP BY request_id
