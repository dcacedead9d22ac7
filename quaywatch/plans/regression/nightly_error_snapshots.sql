SELECT
    'ACCOUNT_WIDE' AS bundle_id,
    start_time::DATE AS snapshot_date,
    count(*) AS total_queries,
    count(error_code) AS error_count,
    ((2000000 * error_count + total_queries) // (2 * total_queries)) / 10000 AS error_rate,
    created_at
FROM generate_series(TIMESTAMP '2026-03-30 06:00:00', TIMESTAMP '2026-04-01 06:00:00', INTERVAL 1 DAY) runs (created_at)
JOIN query_history ON visible_at <= created_at AND created_at::DATE - start_time::DATE BETWEEN 1 AND 30
GROUP BY snapshot_date, created_at
QUALIFY created_at = min(created_at) OVER (PARTITION BY snapshot_date)
