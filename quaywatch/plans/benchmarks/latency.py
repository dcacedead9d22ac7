"""Latency percentiles of successful calls, compared across the two warehouse types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.operators.percentiles import exact_percentiles
from quaywatch.plans.benchmarks.calls import (
    CALL_COUNT_COL,
    INTERACTIVE,
    LEVEL_KEYS_BY_NAME,
    LEVEL_KEYS_BY_TYPE,
    SECONDS_PER_LEVEL,
    STANDARD,
    outcome_counts,
    successful_latency,
)

PERCENTILES = {"p50": 50, "p95": 95, "p99": 99}
_PERCENTILE_MS_COLUMNS = {name: f"{name}_ms" for name in PERCENTILES}

# Column suffixes of the two warehouse types in side-by-side reports.
_WAREHOUSE_TYPE_BY_SUFFIX = {"std": STANDARD, "int": INTERACTIVE}


def _get_group_sizes(
    tally: DataFrame | None, keys: Sequence[str], successes_only: bool
) -> DataFrame | None:
    if tally is None:
        return None
    return (
        (tally.filter("success") if successes_only else tally)
        .groupBy(*keys)
        .agg(F.sum(CALL_COUNT_COL).alias("count"))
    )


def _compute_percentiles(
    calls: DataFrame,
    keys: Sequence[str],
    interpolate: bool = True,
    tally: DataFrame | None = None,
) -> DataFrame:
    successful_calls = calls.filter("success")
    group_sizes = _get_group_sizes(tally, keys, successes_only=True)
    percentiles = exact_percentiles(
        successful_calls,
        keys,
        "latency_ms",
        PERCENTILES,
        interpolate,
        group_sizes=group_sizes,
    )
    return percentiles.withColumnRenamed("value_count", "queries")


def level_figures(calls: DataFrame, tally: DataFrame | None = None) -> DataFrame:
    """Compute outcome and latency metrics per run, warehouse type and concurrency level.

    Reports can reuse the result as ``level_metrics`` to avoid rescanning the calls. Pass pre-aggregated call counts as
    ``tally`` to skip the counting pass.
    """
    aggregates = (
        *outcome_counts(),
        F.sum("latency_ms").alias("total_time_ms"),
        F.avg("latency_ms").alias("avg_ms"),
        F.min("latency_ms").alias("min_ms"),
        F.max("latency_ms").alias("max_ms"),
    )
    calls_with_latency = calls.withColumn("latency_ms", successful_latency())
    group_sizes = _get_group_sizes(tally, LEVEL_KEYS_BY_TYPE, successes_only=False)
    level_metrics = exact_percentiles(
        calls_with_latency,
        LEVEL_KEYS_BY_TYPE,
        "latency_ms",
        PERCENTILES,
        aggregates=aggregates,
        group_sizes=group_sizes,
    )
    return level_metrics.withColumnRenamed("value_count", "queries")


def build_level_report(
    calls: DataFrame,
    duration_sec: float = SECONDS_PER_LEVEL,
    level_metrics: DataFrame | None = None,
) -> DataFrame:
    """Report outcomes, throughput and latency per run, warehouse type and concurrency level."""
    if level_metrics is None:
        level_metrics = level_figures(calls)
    volume_cols = (
        "total",
        "succeeded",
        "failed",
        "failure_rate_pct",
        (F.col("queries") / duration_sec).alias("qps"),
    )
    latency_cols = (*_PERCENTILE_MS_COLUMNS.values(), "avg_ms", "min_ms", "max_ms")
    return level_metrics.withColumnsRenamed(_PERCENTILE_MS_COLUMNS).select(
        *LEVEL_KEYS_BY_TYPE, *volume_cols, *latency_cols
    )


def compute_discrete_percentiles(calls: DataFrame) -> DataFrame:
    """Compute non-interpolated latency percentiles and the error count for each level with a successful call."""
    error_counts = calls.groupBy(*LEVEL_KEYS_BY_NAME).agg(
        F.count_if(~F.col("success")).alias("errors")
    )
    percentiles = _compute_percentiles(
        calls, LEVEL_KEYS_BY_NAME, interpolate=False
    ).withColumnsRenamed(_PERCENTILE_MS_COLUMNS)
    return percentiles.join(error_counts, LEVEL_KEYS_BY_NAME).select(
        *LEVEL_KEYS_BY_NAME, "queries", "errors", *_PERCENTILE_MS_COLUMNS.values()
    )


def compute_long_form_percentiles(
    calls: DataFrame, tally: DataFrame | None = None
) -> DataFrame:
    """Compute percentiles per query type and level, unpivoted to one row per percentile for charting."""
    keys = ["run_id", "query_type", "warehouse_type", "concurrency_level"]
    return _compute_percentiles(calls, keys, tally=tally).unpivot(
        keys, list(PERCENTILES), "percentile_name", "latency_ms"
    )


def compute_approx_percentiles(
    calls: DataFrame, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate percentiles across all runs in one pass with a mergeable sketch, to within ``rank_error`` in rank."""
    keys = ["warehouse_type", "concurrency_level", "query_type"]
    quantiles = [percent / 100 for percent in PERCENTILES.values()]
    estimates = F.percentile_approx("latency_ms", quantiles, int(1 / rank_error))
    aggregated = (
        calls.filter("success")
        .groupBy(*keys)
        .agg(F.count("*").alias("queries"), estimates.alias("estimates"))
    )
    return aggregated.select(
        *keys,
        "queries",
        *(
            F.col("estimates")[index].alias(name)
            for index, name in enumerate(_PERCENTILE_MS_COLUMNS.values())
        ),
    )


def pivot_by_warehouse_type(
    calls: DataFrame, level_metrics: DataFrame | None = None
) -> DataFrame:
    """Pivot query counts and percentiles by warehouse type into ``queries_std``, ``p50_int`` and so on.

    Returns one row per run and level with a successful call. Columns are null for a warehouse type without one.
    """
    percentiles = (
        _compute_percentiles(calls, LEVEL_KEYS_BY_TYPE)
        if level_metrics is None
        else level_metrics.filter(F.col("queries") > 0)
    )
    return percentiles.groupBy("run_id", "concurrency_level").agg(
        *(
            F.max(
                F.when(F.col("warehouse_type") == warehouse_type, F.col(metric))
            ).alias(f"{metric}_{suffix}")
            for metric in ("queries", *PERCENTILES)
            for suffix, warehouse_type in _WAREHOUSE_TYPE_BY_SUFFIX.items()
        )
    )


def speedup_ratio(percentile: str) -> Column:
    """Return standard latency divided by interactive latency, clamping the latter to at least 1 ms to bound the ratio."""
    return (
        F.col(f"{percentile}_std") / F.greatest(f"{percentile}_int", F.lit(1.0))
    ).alias(f"speedup_{percentile}")


def compute_speedups(
    calls: DataFrame, level_metrics: DataFrame | None = None
) -> DataFrame:
    """Return percentiles and speedup ratios for each level where both warehouse types had a successful call."""
    comparable_levels = pivot_by_warehouse_type(calls, level_metrics).dropna(
        subset=["queries_std", "queries_int"]
    )
    comparison_cols = (
        column
        for name in PERCENTILES
        for column in (f"{name}_std", f"{name}_int", speedup_ratio(name))
    )
    return comparable_levels.select("run_id", "concurrency_level", *comparison_cols)
