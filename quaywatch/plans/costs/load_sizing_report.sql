WITH sums AS (
    SELECT
        warehouse_name, query_tag, warehouse_size, size_rank, rate, count(*) AS runs,
        sum(execution_time) AS exec_ms, count(execution_time) AS executed,
        min(exec_sec) AS min_exec_sec, max(exec_sec) AS max_exec_sec,
        sum(total_elapsed_time) AS elapsed_ms, count(total_elapsed_time) AS timed
    FROM {{load_runs}}
    GROUP BY ALL
)
SELECT
    warehouse_name, query_tag, warehouse_size, size_rank, runs,
    ((exec_ms + sign(exec_ms) * 5 * executed) // (10 * executed)) / 100 AS avg_exec_sec,
    min_exec_sec, max_exec_sec,
    ((elapsed_ms + sign(elapsed_ms) * 5 * timed) // (10 * timed)) / 100 AS avg_elapsed_sec,
    rate AS credits_per_hour,
    ((rate * elapsed_ms + 180 * timed * sign(elapsed_ms)) // (360 * timed)) / 10000 AS avg_credits_per_load,
    ((3 * rate * elapsed_ms + 180 * timed * sign(elapsed_ms)) // (360 * timed)) / 10000 AS avg_cost_usd
FROM sums
