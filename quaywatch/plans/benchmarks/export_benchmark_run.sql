SELECT * FROM {{benchmark_calls}}
WHERE run_id = (SELECT run_id FROM benchmark_results ORDER BY run_timestamp DESC, run_id DESC LIMIT 1)
