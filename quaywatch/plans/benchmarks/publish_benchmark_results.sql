SELECT * FROM {{benchmark_calls}}
