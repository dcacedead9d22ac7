"""Warehouse size recommendations based on historical load timings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaywatch.functions.sizes import (
    CREDITS_PER_HOUR,
    LOAD_THREADS,
    credits_per_hour,
    size_rank,
)
from quaywatch.plans.costs.load_runs import MS_PER_HOUR


def _filter_comparable_loads(timings: DataFrame) -> DataFrame:
    return timings.filter(
        (F.col("total_elapsed_time") > 0)
        & F.col("warehouse_size").isin(*CREDITS_PER_HOUR)
    )


def compare_sizes(timings: DataFrame) -> DataFrame:
    """Compare each size's speed and credit cost with the smallest and next smaller size of the same warehouse.

    A size is flagged ``diminishing`` if it costs more per load than the next smaller one. The ``recommended`` size is
    the cheapest, with ties broken by shortest elapsed time.
    """
    total_ms = F.sum(F.col("total_elapsed_time").cast("double"))
    run_count = F.count("*")
    # Compute each metric with a single division of whole numbers, so floating-point error cannot break cost ties.
    size_stats = (
        _filter_comparable_loads(timings)
        .groupBy("warehouse_name", "warehouse_size")
        .agg(
            (total_ms / (run_count * 1000)).alias("avg_elapsed_sec"),
            (
                total_ms
                * credits_per_hour(F.col("warehouse_size"))
                / (run_count * MS_PER_HOUR)
            ).alias("credits_per_load"),
        )
    )
    elapsed = F.col("avg_elapsed_sec")
    cost = F.col("credits_per_load")
    warehouse_window = Window.partitionBy("warehouse_name")
    size_window = warehouse_window.orderBy(size_rank(F.col("warehouse_size")))
    return size_stats.withColumns(
        {
            "speedup_vs_smallest": F.first(elapsed).over(size_window) / elapsed,
            "speedup_vs_previous": F.lag(elapsed).over(size_window) / elapsed,
            "credit_ratio_vs_smallest": cost / F.first(cost).over(size_window),
            "credit_ratio_vs_previous": cost / F.lag(cost).over(size_window),
            "diminishing": F.coalesce(
                cost > F.lag(cost).over(size_window), F.lit(False)
            ),
            "recommended": F.row_number().over(warehouse_window.orderBy(cost, elapsed))
            == 1,
        }
    )


def fit_scaling_curve(timings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log2(seconds) on size doublings for each warehouse's successful loads.

    A speedup of 2 per doubling means that a larger size is faster at no extra cost.
    """
    doublings = size_rank(F.col("warehouse_size")) - 1
    log_seconds = F.log2(F.col("total_elapsed_time") / 1000)
    regressions = (
        _filter_comparable_loads(timings.filter(F.col("error_code").isNull()))
        .groupBy("warehouse_name")
        .agg(
            F.count("*").alias("runs"),
            F.regr_slope(log_seconds, doublings).alias("slope"),
            F.regr_intercept(log_seconds, doublings).alias("intercept"),
            (F.min(doublings) < F.max(doublings)).alias("several_sizes"),
        )
    )
    xlarge_doublings = list(LOAD_THREADS).index("X-Large")
    return regressions.filter("several_sizes").select(
        "warehouse_name",
        "runs",
        F.pow(2.0, -F.col("slope")).alias("speedup_per_doubling"),
        F.pow(2.0, "intercept").alias("predicted_xsmall_sec"),
        F.pow(2.0, F.col("intercept") + F.col("slope") * xlarge_doublings).alias(
            "predicted_xlarge_sec"
        ),
    )
