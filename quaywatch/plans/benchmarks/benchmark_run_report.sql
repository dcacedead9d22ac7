SELECT
    run_id, warehouse_type, concurrency_level,
    count(*) AS total,
    count(ms) AS succeeded,
    total - succeeded AS failed,
    100 * failed / total AS failure_rate_pct,
    succeeded / 120 AS qps,
    quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.99) AS p99_ms,
    avg(ms) AS avg_ms, min(ms) AS min_ms, max(ms) AS max_ms
FROM (SELECT *, CASE WHEN success THEN latency_ms END AS ms FROM {{benchmark_calls}})
GROUP BY run_id, warehouse_type, concurrency_level
