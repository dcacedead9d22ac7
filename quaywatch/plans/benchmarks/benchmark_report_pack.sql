SELECT source, report, run_id, count(*) AS row_count, sum(figure) AS control_total
FROM (VALUES ('table'), ('csv')) sources (source), (
    SELECT 'run_overview', run_id, succeeded::DOUBLE FROM {{run_overview}}
    UNION ALL SELECT 'benchmark_run_report', run_id, p95_ms::DOUBLE FROM {{benchmark_run_report}}
    UNION ALL SELECT 'latency_by_query_type', run_id, latency_ms::DOUBLE FROM {{latency_by_query_type}}
    UNION ALL SELECT 'latency_speedup', run_id, speedup_p50::DOUBLE FROM {{latency_speedup}}
    UNION ALL SELECT 'peak_comparison', run_id, throughput_ratio::DOUBLE FROM {{peak_comparison}}
    UNION ALL SELECT 'cost_efficiency', run_id, daily_cost::DOUBLE FROM {{cost_efficiency}}
    UNION ALL SELECT 'failures_by_query_type', run_id, failed::DOUBLE FROM {{failures_by_query_type}}
    UNION ALL SELECT 'top_errors', run_id, occurrences::DOUBLE FROM {{top_errors}}
) figures (report, run_id, figure)
GROUP BY source, report, run_id
