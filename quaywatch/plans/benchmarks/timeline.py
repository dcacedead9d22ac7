"""Observed duration, throughput and concurrency of each benchmark level, as opposed to the configured values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaywatch.functions.dates import MICROS_PER_SECOND
from quaywatch.functions.numbers import int_divide
from quaywatch.plans.benchmarks.calls import LEVEL_KEYS_BY_NAME

# Splits a two-minute level into 1,200 time buckets.
_BUCKET_MICROS = MICROS_PER_SECOND // 10


def _to_epoch_micros(timestamp_col: str) -> Column:
    """Parse an ISO timestamp as UTC epoch microseconds, regardless of the session time zone; null if invalid."""
    return F.unix_micros(F.concat(timestamp_col, F.lit("Z")).try_cast("timestamp"))


def build_concurrency_timeline(calls: DataFrame) -> DataFrame:
    """Deduplicate calls and aggregate their start and end events per level and timestamp ``at``.

    ``calls`` counts the calls that start, ``busy`` is their total duration, and ``step`` is the net concurrency change.
    Calls with unparseable timestamps or an end before their start are counted as ``unusable``, with a null ``at``.
    """
    start_micros = F.col("began")
    end_micros = F.col("ended")
    is_valid = F.coalesce(start_micros <= end_micros, F.lit(False))
    intervals = (
        calls.withColumns(
            {
                "began": _to_epoch_micros("query_start"),
                "ended": _to_epoch_micros("query_end"),
            }
        )
        .select(
            *LEVEL_KEYS_BY_NAME,
            "thread_id",
            start_micros,
            end_micros,
            F.when(~is_valid, F.array("query_start", "query_end")),
        )
        .distinct()
    )
    delta = F.col("step")
    return (
        intervals.withColumn(
            "step", F.explode(F.when(is_valid, F.lit([1, -1])).otherwise(F.lit([0])))
        )
        .groupBy(
            *LEVEL_KEYS_BY_NAME,
            F.when(delta == 1, start_micros).when(delta == -1, end_micros).alias("at"),
        )
        .agg(
            F.count_if(delta == 1).alias("calls"),
            F.sum(F.when(delta == 1, end_micros - start_micros).cast("double")).alias(
                "busy"
            ),
            F.count_if(delta == 0).alias("unusable"),
            F.sum(delta).alias("step"),
        )
        .withColumn("slice", int_divide(F.col("at"), _BUCKET_MICROS))
    )


def measure_concurrency(calls: DataFrame) -> DataFrame:
    """Measure each level's actual duration, throughput, and average and peak number of in-flight calls.

    The other reports assume the configured duration and concurrency; this one checks both. Running sums are computed
    within 100 ms buckets, so only each bucket's net change and peak need to be combined per level.
    """
    bucket_keys = [*LEVEL_KEYS_BY_NAME, "slice"]
    buckets = (
        build_concurrency_timeline(calls)
        .withColumn(
            "rise", F.sum("step").over(Window.partitionBy(*bucket_keys).orderBy("at"))
        )
        .groupBy(*bucket_keys)
        .agg(
            F.sum("step").alias("net"),
            F.max("rise").alias("rise"),
            *(F.sum(name).alias(name) for name in ("calls", "busy", "unusable")),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
        .withColumn(
            "carried",
            F.sum("net").over(Window.partitionBy(*LEVEL_KEYS_BY_NAME).orderBy("slice"))
            - F.col("net"),
        )
    )
    duration_micros = F.max("last") - F.min("first")
    return buckets.groupBy(*LEVEL_KEYS_BY_NAME).agg(
        F.sum("calls").alias("calls"),
        (duration_micros / MICROS_PER_SECOND).alias("measured_sec"),
        F.try_divide(F.sum("calls"), duration_micros / MICROS_PER_SECOND).alias(
            "calls_per_sec"
        ),
        F.try_divide(F.sum("busy"), duration_micros).alias("avg_in_flight"),
        F.max(F.col("carried") + F.col("rise")).alias("peak_in_flight"),
        F.sum("unusable").alias("unusable_calls"),
    )
