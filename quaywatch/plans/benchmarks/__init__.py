"""Latency, throughput, cost and failure reports for concurrency benchmarks, computed from raw call records."""
