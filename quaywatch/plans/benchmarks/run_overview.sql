SELECT
    run_id,
    count(*) AS total,
    count(*) FILTER (success) AS succeeded,
    total - succeeded AS failed,
    100 * failed / total AS failure_rate_pct,
    list_sort(list(DISTINCT concurrency_level)) AS concurrency_levels,
    list_sort(list(DISTINCT warehouse_type)) AS warehouse_types,
    list_sort(list(DISTINCT query_type)) AS query_types,
    min(benchmark_mode) AS benchmark_mode,
    run_id = max(run_id) OVER () AS is_default,
    CASE
        WHEN bool_or(NOT success AND warehouse_type = 'STANDARD') THEN 0
        ELSE count(*) FILTER (NOT success AND warehouse_type = 'INTERACTIVE')
    END AS interactive_only_failures
FROM {{benchmark_calls}}
GROUP BY run_id
