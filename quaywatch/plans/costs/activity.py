"""Warehouse activity over time: billed uptime and contention between loads and queries.

The data is skewed: one warehouse may run a third of all statements, so its timeline is never sorted in a single task.
Statements are aggregated by start time and windowed within ten-minute buckets, and only one row per bucket is sorted
across the whole warehouse.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quaywatch.functions.dates import MICROS_PER_SECOND, from_micros, to_micros
from quaywatch.functions.numbers import int_divide
from quaywatch.functions.sizes import ALL_CREDITS_PER_HOUR
from quaywatch.functions.text import map_literals

AUTO_SUSPEND_SEC = 60

_WAREHOUSE = "warehouse_name"

# Small enough for one task to process a burst of statements, large enough that a year has only 52,560 buckets.
_BUCKET_MICROS = 600 * MICROS_PER_SECOND


def _aggregate_by_start_time(
    history: DataFrame, busy_condition: Column, *aggregates: Column
) -> DataFrame:
    """Group by warehouse and start time ``at`` (microseconds), with the longest duration matching ``busy_condition``."""
    statements = history.filter(F.isnotnull(_WAREHOUSE)).withColumn(
        "at", to_micros("start_time")
    )
    duration_ms = F.when(busy_condition, F.col("total_elapsed_time"))
    return statements.groupBy(_WAREHOUSE, "at").agg(
        F.max(duration_ms).alias("longest_ms"), *aggregates
    )


def _with_running_state(
    start_events: DataFrame, window: WindowSpec, idle_gap_micros: int
) -> DataFrame:
    """Update ``busy_until`` and ``resumed`` from the preceding rows in the window, and add the ``next`` start time."""
    prev_busy_until = F.col("carried")
    resumed = F.col("resumed")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    window_cols = {
        "carried": F.max("busy_until").over(preceding_window),
        "next": F.lead("at").over(window),
    }
    session_start = F.when(
        prev_busy_until.isNull() | (resumed >= prev_busy_until + idle_gap_micros),
        resumed,
    )
    state_cols = {
        "busy_until": F.greatest(prev_busy_until, "busy_until"),
        "resumed": F.max(session_start).over(window),
    }
    return start_events.withColumns(window_cols).withColumns(state_cols).drop("carried")


def _sweep_intervals(start_events: DataFrame, idle_gap_micros: int) -> DataFrame:
    """Sessionize each warehouse's activity, starting a new session after at least ``idle_gap_micros`` of idle time.

    Adds ``busy_until`` (running maximum end time), ``next`` (next start time) and ``resumed`` (session start time).

    The first pass accumulates each bucket's state in its last row. Those rows are windowed across the warehouse, and
    each is then prepended to the next bucket to seed the second pass. A warehouse's final row has a null ``slice``.
    """
    bucket_keys = [_WAREHOUSE, "slice"]
    start_micros = F.col("at")
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(start_micros)
    warehouse_window = Window.partitionBy(_WAREHOUSE).orderBy(start_micros)
    # Both passes reuse this shuffle. Durations take less shuffle space than end times, so end times are derived after it.
    bucketed = (
        start_events.filter(start_micros.isNotNull())
        .withColumn("slice", int_divide(start_micros, _BUCKET_MICROS))
        .repartition(*bucket_keys)
        .withColumns(
            {
                "busy_until": start_micros + 1000 * F.col("longest_ms"),
                "resumed": start_micros,
            }
        )
        .drop("longest_ms")
    )
    last_per_bucket = _with_running_state(
        bucketed, bucket_window, idle_gap_micros
    ).filter(F.isnull("next"))
    seed_rows = (
        _with_running_state(last_per_bucket, warehouse_window, idle_gap_micros)
        .withColumn("slice", int_divide(F.col("next"), _BUCKET_MICROS))
        .drop("next")
        .repartition(*bucket_keys)
    )
    sessionized = _with_running_state(
        bucketed.unionByName(seed_rows), bucket_window, idle_gap_micros
    )
    return sessionized.filter(F.isnotnull("next") | F.isnull("slice"))


def compute_uptime_periods(
    history: DataFrame, credit_price: float, auto_suspend_sec: int = AUTO_SUSPEND_SEC
) -> DataFrame:
    """Compute each warehouse's uptime periods, from resume to auto-suspend, with their idle time and cost.

    Time is billed at the rate for the warehouse size of the most recently started statement; ties use the largest size.
    """
    auto_suspend_micros = auto_suspend_sec * MICROS_PER_SECOND
    hourly_rate = map_literals(F.col("warehouse_size"), ALL_CREDITS_PER_HOUR)
    billable = history.filter(
        hourly_rate.isNotNull() & (F.col("total_elapsed_time") >= 0)
    )
    start_events = _aggregate_by_start_time(
        billable,
        F.lit(True),
        F.count("*").alias("statements"),
        F.max(hourly_rate).alias("rate"),
    )
    billed_until = F.least("next", F.col("busy_until") + auto_suspend_micros)
    credits = F.sum((billed_until - F.col("at")) * F.col("rate")) / (
        3600 * MICROS_PER_SECOND
    )
    return (
        _sweep_intervals(start_events, auto_suspend_micros)
        .groupBy(_WAREHOUSE, from_micros(F.col("resumed")).alias("resumed_at"))
        .agg(
            from_micros(F.max(billed_until)).alias("suspended_at"),
            F.sum("statements").alias("statements"),
            (F.sum(billed_until - F.col("at")) / MICROS_PER_SECOND).alias("uptime_sec"),
            (
                F.sum(F.greatest(billed_until - F.col("busy_until"), F.lit(0)))
                / MICROS_PER_SECOND
            ).alias("idle_sec"),
            credits.alias("credits"),
            (credits * credit_price).alias("cost_usd"),
        )
    )


def measure_load_contention(history: DataFrame) -> DataFrame:
    """Compare queueing for queries started during and outside of loads, for each warehouse that ran loads."""
    is_load = F.col("query_type") == "COPY"
    is_query = F.col("query_type") == "SELECT"
    queued_ms = F.when(is_query, F.col("queued_overload_time"))
    start_events = _aggregate_by_start_time(
        history.filter(is_load | is_query),
        is_load,
        F.count_if(is_load).alias("loads"),
        F.count_if(is_query).alias("queries"),
        F.count_if(queued_ms > 0).alias("queued"),
        F.count(queued_ms).alias("timed"),
        F.sum(queued_ms).alias("queued_ms"),
    )

    def build_queue_metrics(suffix: str, condition: Column) -> list[Column]:
        def sum_matching(name: str) -> Column:
            return F.zeroifnull(F.sum(F.when(condition, F.col(name))))

        avg_queued_ms = F.try_divide(
            sum_matching("queued_ms"), sum_matching("timed")
        ).alias(f"avg_queued_ms_{suffix}")
        return [
            sum_matching("queries").alias(f"queries_{suffix}"),
            sum_matching("queued").alias(f"queued_{suffix}"),
            avg_queued_ms,
        ]

    is_during_load = F.coalesce(F.col("busy_until") > F.col("at"), F.lit(False))
    return (
        _sweep_intervals(start_events, AUTO_SUSPEND_SEC * MICROS_PER_SECOND)
        .groupBy(_WAREHOUSE)
        .agg(
            F.sum("loads").alias("loads"),
            (F.sum("queries") > 0).alias("mixed"),
            *build_queue_metrics("during", is_during_load),
            *build_queue_metrics("outside", ~is_during_load),
        )
        .filter(F.col("loads") > 0)
    )
