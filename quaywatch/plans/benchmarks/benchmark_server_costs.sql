WITH levels AS (
    SELECT
        run_id, warehouse_name, concurrency_level,
        'IT_BENCH_' || warehouse_name || '_' || concurrency_level || '_' || run_id AS query_tag,
        count(*) AS client_calls,
        avg(latency_ms) AS avg_client_ms
    FROM benchmark_results
    GROUP BY run_id, warehouse_name, concurrency_level
),
charges AS (SELECT DISTINCT * FROM query_attribution)
SELECT *, 2.5 * attributed_credits AS cost_usd
FROM (
    SELECT
        *,
        (SELECT count(*) FROM query_history WHERE query_tag = levels.query_tag) AS server_queries,
        (SELECT avg(total_elapsed_time) FROM query_history WHERE query_tag = levels.query_tag) AS avg_server_ms,
        (SELECT sum(credits_attributed_compute)::DOUBLE FROM charges WHERE query_tag = levels.query_tag)
            AS attributed_credits
    FROM levels
)
