"""Sharding by weighted rendezvous hashing, using only built-in DataFrame functions.

Each (key, shard) pair is hashed to an exponentially distributed score with the shard's weight as its rate, and the key
goes to the lowest-scoring shard. A score does not depend on the other shards, so adding a shard or raising its weight
only moves rows into it, and retiring one only moves its own rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.operators.ranking import add_bucketed_prefix_sum


def get_shard_id(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the key's shard as an index into ``weights``. Keys are distributed in proportion to the weights.

    A weight of 0 retires a shard. Equal keys of the same type share a shard, and null is treated like any other key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    active_shards = [shard for shard, weight in enumerate(weights) if weight]

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 12) + 0.5) / 2**52
        return F.struct((-F.ln(uniform) / weight).alias("wait"), shard.alias("shard"))

    return F.array_min(
        F.zip_with(
            F.lit(active_shards),
            F.lit([float(weights[shard]) for shard in active_shards]),
            score_shard,
        )
    )["shard"]


def assign_shards(
    docs: DataFrame, weights: Sequence[float], key: Column | str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Existing columns with those names are overwritten and all others pass through unchanged, including nulls. Every row
    gets a slot, including duplicates, and empty input gives empty output.

    Slots are ordered by a hash of ``doc_id``, a deterministic permutation in which rows with the same id are adjacent.
    Hash ranges are numbered in separate tasks, so no task sorts a whole shard, however skewed the key is.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = max(4, (16 * num_partitions // len(weights)).bit_length())
    row = F.struct(docs.colRegex("`(?!(shard|slot)$).*`")).alias("row")
    sharded = docs.select(
        row,
        get_shard_id(key, weights).alias("shard"),
        F.xxhash64("doc_id").alias("draw"),
    )
    with_slots = add_bucketed_prefix_sum(
        sharded,
        ["shard"],
        F.shiftright("draw", 64 - range_bits),
        ["draw"],
        F.lit(1),
        "slot",
    )
    return with_slots.select("row.*", "shard", "slot")


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded.repartition(
        "shard", F.floor(F.col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_dir)
