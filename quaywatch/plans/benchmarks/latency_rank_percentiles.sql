SELECT
    * EXCLUDE (sorted),
    sorted[queries * 50 // 100 + 1] AS p50_ms,
    sorted[queries * 95 // 100 + 1] AS p95_ms,
    sorted[queries * 99 // 100 + 1] AS p99_ms
FROM (
    SELECT
        run_id, warehouse_name, concurrency_level,
        count(*) FILTER (success) AS queries,
        count(*) FILTER (NOT success) AS errors,
        list_sort(list(latency_ms) FILTER (success)) AS sorted
    FROM {{benchmark_calls}}
    GROUP BY ALL
)
WHERE queries > 0
