"""Benchmark run summaries and reports on failed and slow calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.numbers import percent
from quaywatch.functions.text import truncate_text
from quaywatch.operators.ranking import top_k_per_group
from quaywatch.plans.benchmarks.calls import (
    INTERACTIVE,
    LEVEL_KEYS_BY_TYPE,
    STANDARD,
    call_count,
    get_default_run_id,
    outcome_counts,
)

# Interactive warehouses cancel a statement after five seconds.
STATEMENT_LIMIT_MS = 5000
SUMMARY_LENGTH = 120
TOP_ERRORS = 10


def summarize_runs(calls: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Summarize each run's outcomes and its configured concurrency levels, warehouse types and query types.

    The collected settings have low cardinality. Runs with failures only on the interactive warehouse also report them
    as ``interactive_only_failures``, because that pattern suggests its statement timeout.
    """

    def failure_count(warehouse_type: str) -> Column:
        return call_count(
            weight_col, ~F.col("success") & (F.col("warehouse_type") == warehouse_type)
        )

    config_cols = ("concurrency_level", "warehouse_type", "query_type")
    runs = calls.groupBy("run_id").agg(
        *outcome_counts(weight_col),
        *(F.sort_array(F.collect_set(name)).alias(f"{name}s") for name in config_cols),
        F.min("benchmark_mode").alias("benchmark_mode"),
        F.when(failure_count(STANDARD) == 0, failure_count(INTERACTIVE))
        .otherwise(0)
        .alias("interactive_only_failures"),
    )
    is_default = (F.col("run_id") == get_default_run_id(calls)).alias("is_default")
    return runs.select(*runs.columns[:-1], is_default, "interactive_only_failures")


def count_failures(calls: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count failed calls per run, warehouse type and query type."""
    failures = calls.filter(~F.col("success"))
    return failures.groupBy("run_id", "warehouse_type", "query_type").agg(
        call_count(weight_col).alias("failed")
    )


def get_top_errors(calls: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent full error messages per run, with a truncated summary for display."""
    error_counts = (
        calls.filter(~F.col("success") & F.col("error_message").isNotNull())
        .groupBy("run_id", "error_message")
        .agg(F.count("*").alias("occurrences"))
    )
    summary = truncate_text("error_message", SUMMARY_LENGTH).alias("error_summary")
    return top_k_per_group(
        error_counts, ["run_id"], [F.desc("occurrences"), "error_message"], k
    ).select("run_id", "rank_no", "error_message", summary, "occurrences")


def count_slow_calls(
    calls: DataFrame, limit_ms: float = STATEMENT_LIMIT_MS
) -> DataFrame:
    """Count the calls per level whose latency exceeds ``limit_ms``, including failed calls."""
    total = F.count("*")
    breaches = F.count_if(F.col("latency_ms") > limit_ms)
    return calls.groupBy(*LEVEL_KEYS_BY_TYPE).agg(
        total.alias("total"),
        breaches.alias("breaches"),
        percent(breaches, total).alias("breach_rate_pct"),
        (breaches > 0).alias("breached"),
    )
