WITH levels AS (
    SELECT *, 1000 * 2.5 * (120 / 3600) / succeeded AS cost FROM {{benchmark_run_report}} WHERE succeeded > 0
),
peaks AS (SELECT run_id, max(concurrency_level) AS peak_level FROM levels GROUP BY run_id)
SELECT
    peaks.*,
    coalesce(s.succeeded, 0) AS std_queries, coalesce(i.succeeded, 0) AS int_queries,
    s.p50_ms AS std_p50_ms, s.p95_ms AS std_p95_ms, i.p50_ms AS int_p50_ms,
    i.succeeded - s.succeeded AS extra_queries,
    CASE WHEN extra_queries IS NOT NULL THEN s.p50_ms / greatest(i.p50_ms, 1) END AS speedup_p50,
    CASE WHEN extra_queries IS NOT NULL THEN i.qps / greatest(s.qps, 0.1) END AS throughput_ratio,
    CASE WHEN extra_queries IS NOT NULL THEN s.cost / greatest(i.cost, 0.0001) END AS cost_ratio
FROM peaks
LEFT JOIN levels s ON s.run_id = peaks.run_id AND s.concurrency_level = peak_level AND s.warehouse_type = 'STANDARD'
LEFT JOIN levels i ON i.run_id = peaks.run_id AND i.concurrency_level = peak_level AND i.warehouse_type = 'INTERACTIVE'
