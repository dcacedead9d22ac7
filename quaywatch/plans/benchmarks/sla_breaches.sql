SELECT
    run_id, warehouse_type, concurrency_level,
    count(*) AS total,
    count(*) FILTER (latency_ms > 5000) AS breaches,
    100 * breaches / total AS breach_rate_pct,
    breaches > 0 AS breached
FROM benchmark_results
GROUP BY run_id, warehouse_type, concurrency_level
