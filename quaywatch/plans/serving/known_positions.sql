SELECT
    p.*, (market_value - cost_basis)::DECIMAL(13, 2) AS unrealized_pnl, security_name, asset_class, sector, cusip,
    (row_number() OVER (
        PARTITION BY account_id, trade_date ORDER BY market_value DESC NULLS LAST, position_id
    ))::INTEGER AS rank_no
FROM positions p JOIN securities s ON p.security_id = s.security_id
