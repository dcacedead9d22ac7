SELECT
    'ACCOUNT_WIDE' AS bundle_id,
    start_time::DATE AS snapshot_date,
    count(*) AS total_queries,
    count(error_code) AS error_count,
    ((2000000 * error_count + total_queries) // (2 * total_queries)) / 10000 AS error_rate
FROM (SELECT *, start_time::DATE + INTERVAL 30 HOUR AS cut_off FROM query_history)
WHERE visible_at <= cut_off AND cut_off < (SELECT max(visible_at) FROM query_history)
GROUP BY snapshot_date
