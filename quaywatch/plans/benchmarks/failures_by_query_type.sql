SELECT run_id, warehouse_type, query_type, count(*) AS failed FROM {{benchmark_calls}} WHERE NOT success GROUP BY ALL
