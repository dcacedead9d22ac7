SELECT
    run_id, warehouse_name, concurrency_level,
    count(*) FILTER (success) AS succeeded,
    count(*) FILTER (NOT success) AS failed,
    avg(latency_ms) FILTER (success) AS avg_ms,
    max(latency_ms) FILTER (success) AS max_ms
FROM {{benchmark_calls}}
GROUP BY ALL
