"""Builds and stores the report tables for the benchmark dashboard."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.plans.benchmarks import economics, latency, outcomes
from quaywatch.plans.benchmarks.calls import CALL_COUNT_COL, aggregate_calls
from quaywatch.plans.benchmarks.economics import Tariff
from quaywatch.sources.store import Store
from quaywatch.sources.workspace import materialize


def store_reports(
    store: Store, source: str, calls: DataFrame, cost_config: Tariff, daily_volume: int
) -> DataFrame:
    """Overwrite all ``<source>_<report>`` tables in a single operation.

    Returns the ``row_count`` and ``control_total`` (the sum of the primary metric) for each stored report and run.
    """
    # Most reports use these two aggregates. Only per-query-type percentiles and error messages need the raw calls.
    # Error messages are excluded from the call counts because they can be unique to each failed call.
    call_counts = materialize(aggregate_calls(calls), "call-tally")
    level_metrics = materialize(
        latency.level_figures(calls, call_counts), "level-figures"
    )
    reports = {
        "run_overview": (
            outcomes.summarize_runs(call_counts, CALL_COUNT_COL),
            "succeeded",
        ),
        "benchmark_run_report": (
            latency.build_level_report(calls, cost_config.duration_sec, level_metrics),
            "p95_ms",
        ),
        "latency_by_query_type": (
            latency.compute_long_form_percentiles(calls, call_counts),
            "latency_ms",
        ),
        "latency_speedup": (
            latency.compute_speedups(calls, level_metrics),
            "speedup_p50",
        ),
        "peak_comparison": (
            economics.compare_at_peak_concurrency(calls, cost_config, level_metrics),
            "throughput_ratio",
        ),
        "cost_efficiency": (
            economics.compute_level_costs(
                calls, cost_config, daily_volume, level_metrics
            ),
            "daily_cost",
        ),
        "failures_by_query_type": (
            outcomes.count_failures(call_counts, CALL_COUNT_COL),
            "failed",
        ),
        "top_errors": (
            outcomes.get_top_errors(calls, outcomes.TOP_ERRORS),
            "occurrences",
        ),
    }
    stored_tables = store.write_all(
        replace={
            f"{source}_{name}": report_df for name, (report_df, _) in reports.items()
        }
    )
    metric_dfs = (
        stored_tables[f"{source}_{name}"].select(
            F.lit(source), F.lit(name), "run_id", F.col(metric_col).cast("double")
        )
        for name, (_, metric_col) in reports.items()
    )
    return (
        reduce(DataFrame.union, metric_dfs)
        .toDF("source", "report", "run_id", "figure")
        .groupBy("source", "report", "run_id")
        .agg(F.count("*").alias("row_count"), F.sum("figure").alias("control_total"))
    )
