"""Top-k, prefix sums and row numbers that avoid sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quaywatch.sources.workspace import materialize

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame, order_by: SortOrder, k: int, rank_col: str = "rank_no"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task keeps its local top ``k``, so the window input stays small."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark's window group limit optimization keeps ``k`` rows per group in each task before the shuffle, reducing skew.
    When ``k`` exceeds that rule's threshold, rows are first ranked within each partition to get the same effect.
    """

    def filter_top_k(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_k(
            df.withColumn("_task", F.spark_partition_id()), *keys, "_task"
        ).drop("_task")
    return filter_top_k(df, *keys)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group in the given sort order."""
    return top_k_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def add_bucketed_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: SortOrder,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` per group, ordered by ``bucket``, then ``order_by``.

    ``bucket`` must split each group into a bounded number of contiguous ranges. Each bucket is summed independently,
    seeded by an offset row with the total of all preceding buckets, so only bucket totals are gathered in one task.
    """
    bucketed_df = df.withColumns(
        {"_piece": bucket, "_amount": amount, "_is_row": F.lit(True)}
    )

    def sum_preceding(window: WindowSpec) -> Column:
        return F.zeroifnull(
            F.sum("_amount").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    offsets_df = (
        bucketed_df.groupBy(*keys, "_piece")
        .agg(F.sum("_amount").alias("_amount"))
        .withColumn(
            "_amount", sum_preceding(Window.partitionBy(*keys).orderBy("_piece"))
        )
    )
    bucket_window = Window.partitionBy(*keys, "_piece").orderBy(
        F.asc_nulls_first("_is_row"), *order_by
    )
    summed_df = bucketed_df.unionByName(
        offsets_df, allowMissingColumns=True
    ).withColumn(output_col, sum_preceding(bucket_window))
    return summed_df.filter("_is_row").select(*df.columns, output_col)


def assign_range_buckets(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add ``_range``, a bucket ID that splits the sorted rows into roughly equal-sized ranges for any distribution."""
    bucketed_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the result to ensure both downstream steps see the same buckets.
    return materialize(bucketed_df, "ranges")


def add_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Apply :func:`add_bucketed_prefix_sum` using range partitioning, for groups with no natural bucket column."""
    return add_bucketed_prefix_sum(
        assign_range_buckets(df, [*keys, *order_by]),
        keys,
        F.col("_range"),
        order_by,
        amount,
        output_col,
    ).drop("_range")


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``, but distribute large groups across tasks."""
    return add_prefix_sum(df, keys, order_by, F.lit(1), output_col).withColumn(
        output_col, (F.col(output_col) + 1).cast("int")
    )
