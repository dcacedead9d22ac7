"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all values of a group in one task's memory. This module counts the groups first and sorts
only the small ones in a single task. For large groups, a fine-grained logarithmic histogram identifies the few buckets
that contain the target ranks, and only the distinct values in those buckets are sorted.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaywatch.functions.numbers import int_divide
from quaywatch.operators.joins import lookup_join
from quaywatch.operators.ranking import add_prefix_sum
from quaywatch.sources.workspace import materialize

# Maximum number of values a task holds in memory per group (under a megabyte).
MAX_SORTED_VALUES = 100_000

# Buckets have a relative width of 0.2%, so durations from a microsecond to a year, in milliseconds, need 12,400 buckets.
_BUCKETS_PER_LOG_UNIT = 512


class _PercentilePosition(NamedTuple):
    """The two zero-based ranks that bound a percentile, and the interpolation weight of the upper rank."""

    lower: Column
    upper: Column
    weight: Column

    def value(self, value_at_rank: Callable[[Column], Column]) -> Column:
        lower_value = value_at_rank(self.lower)
        upper_value = value_at_rank(self.upper)
        return lower_value + (upper_value - lower_value) * self.weight


def _get_percentile_position(
    count: Column, percent: int, interpolate: bool
) -> _PercentilePosition:
    if not interpolate:
        rank = F.least(int_divide(count * percent, 100), count - 1)
        return _PercentilePosition(rank, rank, F.lit(0.0))
    scaled_rank = (count - 1) * percent
    return _PercentilePosition(
        int_divide(scaled_rank, 100),
        int_divide(scaled_rank + 99, 100),
        scaled_rank % 100 / 100,
    )


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Mapping[str, int],
    interpolate: bool = True,
    max_sorted: int = MAX_SORTED_VALUES,
    aggregates: Sequence[Column] = (),
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute exact percentiles for each group that has a non-null value.

    Returns one row per group with the keys, ``value_count`` and a column for each entry in ``percents``.

    With ``interpolate``, percentile p is linearly interpolated at position (n - 1) * p of the n sorted values.
    Otherwise it is the observed value at position floor(n * p). Values must be finite.

    Additional ``aggregates`` are computed in the same pass for small groups. They cover all rows, so groups with only
    null values are then returned too. Pass ``group_sizes`` to skip the counting pass. It must contain each group's keys
    and a ``count`` that is an upper bound on its row count.
    """
    has_value = F.col("_value").isNotNull()
    values_df = rows.withColumn("_value", F.col(value)).filter(
        has_value | bool(aggregates)
    )
    positions = {
        name: _get_percentile_position(F.col("value_count"), percent, interpolate)
        for name, percent in percents.items()
    }
    if group_sizes is None:
        group_sizes = values_df.groupBy(*keys).count()
    large_groups = group_sizes.filter(F.col("count") > max_sorted)
    if large_groups.isEmpty():
        return _percentiles_by_sort(values_df, keys, positions, aggregates)
    large_groups = materialize(large_groups, "large-groups")
    small_group_rows, large_group_rows = (
        lookup_join(values_df, large_groups, keys, how)
        for how in ("left_anti", "left_semi")
    )
    large_group_stats = _percentiles_by_histogram(
        large_group_rows.filter(has_value), keys, positions
    )
    if aggregates:
        large_group_stats = lookup_join(
            large_group_rows.groupBy(*keys).agg(*aggregates), large_group_stats, keys
        ).fillna({"value_count": 0})
    return _percentiles_by_sort(
        small_group_rows, keys, positions, aggregates
    ).unionByName(large_group_stats)


def _percentiles_by_sort(
    values_df: DataFrame,
    keys: Sequence[str],
    positions: Mapping[str, _PercentilePosition],
    aggregates: Sequence[Column],
) -> DataFrame:
    grouped_df = values_df.groupBy(*keys).agg(
        F.count("_value").alias("value_count"),
        F.sort_array(F.collect_list("_value")).alias("_sorted"),
        *aggregates,
    )
    percentile_cols = (
        position.value(lambda rank: F.get("_sorted", rank.cast("int"))).alias(name)
        for name, position in positions.items()
    )
    return grouped_df.select("*", *percentile_cols).drop("_sorted")


def _percentiles_by_histogram(
    values_df: DataFrame,
    keys: Sequence[str],
    positions: Mapping[str, _PercentilePosition],
) -> DataFrame:
    value = F.col("_value")
    start_rank = F.col("_start")
    count = F.col("count")
    bucketed_df = values_df.withColumn(
        "_bucket",
        (F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT).cast("int"),
    )

    def contains_rank(rank: Column) -> Column:
        return (start_rank <= rank) & (rank < start_rank + count)

    group_window = Window.partitionBy(*keys)
    histogram = (
        bucketed_df.groupBy(*keys, "_bucket")
        .count()
        .withColumn(
            "_start", F.sum(count).over(group_window.orderBy("_bucket")) - count
        )
        .withColumn("value_count", F.sum(count).over(group_window))
    )
    target_ranks = F.array(
        *(
            rank
            for position in positions.values()
            for rank in (position.lower, position.upper)
        )
    )
    # Materialize the buckets so that Spark knows their size and can broadcast them instead of shuffling the rows.
    target_buckets = materialize(
        histogram.filter(F.exists(target_ranks, contains_rank)).drop("count"),
        "wanted-buckets",
    )
    bucket_keys = [*keys, "_bucket"]
    value_counts = (
        lookup_join(bucketed_df, target_buckets, bucket_keys, "inner")
        .groupBy(*bucket_keys, "value_count", start_rank, value)
        .count()
    )
    # Tightly clustered values may all fall into one bucket, so buckets are range-partitioned as well.
    ranked_df = add_prefix_sum(
        value_counts, bucket_keys, [value], count, "_before"
    ).withColumn("_start", start_rank + F.col("_before"))
    percentile_cols = (
        position.value(lambda rank: F.max(F.when(contains_rank(rank), value))).alias(
            name
        )
        for name, position in positions.items()
    )
    return ranked_df.groupBy(*keys, "value_count").agg(*percentile_cols)
