SELECT
    account_id, asset_class, sector,
    count(*) AS position_count,
    sum(market_value)::DECIMAL(24, 2) AS total_market_value,
    sum(unrealized_pnl)::DECIMAL(24, 2) AS total_pnl,
    avg(market_value)::DOUBLE AS avg_position_size,
    (row_number() OVER (
        PARTITION BY account_id ORDER BY sum(market_value) DESC NULLS LAST, asset_class NULLS LAST, sector NULLS LAST
    ))::INTEGER AS rank_no
FROM {{known_positions}}
GROUP BY account_id, asset_class, sector
