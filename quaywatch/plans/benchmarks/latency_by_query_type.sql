SELECT
    run_id, query_type, warehouse_type, concurrency_level,
    unnest(['p50', 'p95', 'p99']) AS percentile_name,
    unnest(quantile_cont(latency_ms, [0.5, 0.95, 0.99])) AS latency_ms
FROM {{benchmark_calls}}
WHERE success
GROUP BY run_id, query_type, warehouse_type, concurrency_level
