SELECT
    run_id, warehouse_type, concurrency_level,
    count(*) AS queries,
    sum(latency_ms) AS total_time_ms,
    queries / 120 AS qps,
    2.5::DOUBLE * 120 / 3600 AS cost_per_run,
    cost_per_run / queries AS cost_per_query,
    1000 * cost_per_query AS cost_per_1000_queries,
    500000 / qps / 3600 AS hours_for_daily_volume,
    2.5 * hours_for_daily_volume AS daily_cost,
    hours_for_daily_volume > 24 AS over_24h
FROM {{benchmark_calls}}
WHERE success
GROUP BY run_id, warehouse_type, concurrency_level
