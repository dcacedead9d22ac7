SELECT
    unnest(['POSITIONS', 'POSITIONS_INTERACTIVE']) AS table_name,
    count(*) AS row_count,
    sum(market_value - cost_basis)::DECIMAL(24, 2) AS total_pnl
FROM positions
UNION ALL
SELECT unnest(['SECURITIES', 'SECURITIES_INTERACTIVE']), count(*), NULL FROM securities
