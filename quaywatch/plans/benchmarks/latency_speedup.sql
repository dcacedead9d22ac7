WITH levels AS (SELECT * FROM {{benchmark_run_report}} WHERE succeeded > 0)
SELECT
    run_id, concurrency_level,
    s.p50_ms AS p50_std, i.p50_ms AS p50_int, s.p50_ms / greatest(i.p50_ms, 1) AS speedup_p50,
    s.p95_ms AS p95_std, i.p95_ms AS p95_int, s.p95_ms / greatest(i.p95_ms, 1) AS speedup_p95,
    s.p99_ms AS p99_std, i.p99_ms AS p99_int, s.p99_ms / greatest(i.p99_ms, 1) AS speedup_p99
FROM levels s JOIN levels i USING (run_id, concurrency_level)
WHERE s.warehouse_type = 'STANDARD' AND i.warehouse_type = 'INTERACTIVE'
