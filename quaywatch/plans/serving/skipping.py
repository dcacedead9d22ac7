"""Data skipping metrics: how much of a positions table a lookup must scan, given per-file min/max statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.operators.joins import lookup_join, summarise_wanted
from quaywatch.operators.ranking import (
    assign_range_buckets,
    add_prefix_sum,
    add_bucketed_prefix_sum,
)
from quaywatch.plans.serving.layout import CLUSTERED_POSITIONS, POSITIONS
from quaywatch.plans.serving.lookups import LOOKUP_KEYS, with_pnl
from quaywatch.sources.store import Store

SORT_KEYS = {
    POSITIONS: ["position_id"],
    CLUSTERED_POSITIONS: [*LOOKUP_KEYS, "position_id"],
}


def _partition_into_blocks(
    df: DataFrame, sort_keys: Sequence[str], block_rows: int
) -> DataFrame:
    """Repartition so that splitting each task's output every ``block_rows`` rows gives contiguous sort key ranges."""
    numbered = add_prefix_sum(df, [], sort_keys, F.lit(1), "_row")
    return (
        numbered.repartition(F.floor(F.col("_row") / block_rows))
        .sortWithinPartitions("_row")
        .drop("_row")
    )


def write_blocks(store: Store, positions: DataFrame, block_rows: int) -> None:
    """Overwrite both positions tables with files of ``block_rows`` rows. The layout is the same on any cluster."""
    with store.transaction():
        for table_name, sort_keys in SORT_KEYS.items():
            store.replace(
                table_name,
                _partition_into_blocks(with_pnl(positions), sort_keys, block_rows),
                maxRecordsPerFile=block_rows,
            )


def get_block_ranges(store: Store) -> DataFrame:
    """Return the row count and min/max account and date for each file of both positions tables."""
    unclustered, clustered = (
        store.read(table_name).select(
            F.lit(table_name).alias("table_name"), "_metadata.file_path", *LOOKUP_KEYS
        )
        for table_name in SORT_KEYS
    )
    min_max_exprs = (
        agg_fn(key).alias(f"{agg_fn.__name__}_{key}")
        for key in LOOKUP_KEYS
        for agg_fn in (F.min, F.max)
    )
    return (
        unclustered.union(clustered)
        .groupBy("table_name", "file_path")
        .agg(F.count("*").alias("rows"), *min_max_exprs)
    )


def _count_matching_blocks(block_ranges: DataFrame, keys: DataFrame) -> DataFrame:
    """For each table and distinct lookup key, count the blocks whose ranges contain the key and sum their rows.

    Uses a sweep line to avoid a range join between keys and blocks. For each requested date, block start and end events
    are sorted by account, and the prefix sum at a key gives the number of blocks that contain it.
    """
    min_date, max_date = (
        keys.select(agg_fn("trade_date")).scalar() for agg_fn in (F.min, F.max)
    )
    clipped_ranges = block_ranges.withColumns(
        {
            "first": F.greatest("min_trade_date", min_date),
            "last": F.least("max_trade_date", max_date),
        }
    )
    endpoints = F.stack(
        F.lit(2), "min_account_id", F.lit(1), "max_account_id", F.lit(-1)
    ).alias("account_id", "step")
    block_events = (
        clipped_ranges.withColumn(
            "trade_date",
            F.explode(
                F.when(F.col("first") <= F.col("last"), F.sequence("first", "last"))
            ),
        )
        .select("table_name", "trade_date", "rows", endpoints)
        .withColumn("rows", F.col("rows") * F.col("step"))
    )
    lookup_events = keys.select(
        "*",
        F.explode(F.lit(list(SORT_KEYS))).alias("table_name"),
        F.lit(0).alias("step"),
    )
    partition_keys = ["table_name", "trade_date"]
    order_by = ["account_id", F.desc("step")]
    events = assign_range_buckets(
        block_events.unionByName(lookup_events, allowMissingColumns=True),
        [*partition_keys, *order_by],
    )
    for value_col, total_col in (("step", "blocks_read"), ("rows", "rows_read")):
        events = add_bucketed_prefix_sum(
            events,
            partition_keys,
            F.col("_range"),
            order_by,
            F.col(value_col),
            total_col,
        )
    return events.filter(F.col("step") == 0).select(
        "table_name", *LOOKUP_KEYS, "blocks_read", "rows_read"
    )


def measure_reads_per_request(
    positions: DataFrame, block_ranges: DataFrame, requests: DataFrame
) -> DataFrame:
    """For each distinct request and table, count the matching rows and the blocks and rows that must be scanned."""
    keys = requests.select(*LOOKUP_KEYS).distinct()
    match_counts = summarise_wanted(
        positions, keys, lambda df: df.groupBy(*LOOKUP_KEYS).count()
    )
    table_sizes = block_ranges.groupBy("table_name").agg(
        F.sum("rows").alias("table_rows"), F.count("*").alias("table_blocks")
    )
    reads_per_key = lookup_join(
        lookup_join(
            _count_matching_blocks(block_ranges, keys), match_counts, LOOKUP_KEYS
        ),
        table_sizes,
        ["table_name"],
    ).fillna(0)
    return lookup_join(
        requests.select("request_id", *LOOKUP_KEYS).distinct(),
        reads_per_key,
        LOOKUP_KEYS,
    ).select(
        "request_id",
        "table_name",
        "table_rows",
        "table_blocks",
        F.col("count").alias("matching_rows"),
        "blocks_read",
        "rows_read",
        F.zeroifnull(F.try_divide(100 * F.col("rows_read"), "table_rows")).alias(
            "read_pct"
        ),
    )
