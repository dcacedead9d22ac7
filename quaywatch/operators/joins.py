"""Joins that handle skewed keys."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcasting a million fixed-width keys takes a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 1% at 20 million keys.
BLOOM_FILTER_WORDS = 2**22


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a per-key ``lookup_df`` using null-safe equality, tolerating skewed join keys.

    Adaptive query execution (AQE) broadcasts a small lookup table and otherwise splits skewed partitions, but only when
    both sides come directly from a shuffle and nothing downstream relies on its partitioning. Lookup tables are usually
    aggregated by the join keys, so plain equality would reuse that partitioning. The null-safe comparison gets its own
    shuffle, which keeps the join eligible for skew optimization.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def fan_out_join(
    left_df: DataFrame, left_id_col: str, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a salted inner join, where ``right_df`` has a bounded number of rows per join key.

    AQE detects skew from a join's input size, so it misses skew caused by fan-out. The left side is therefore salted,
    and right rows are replicated only for the salt values in use: a key with one left row needs only one copy.
    """
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = left_df.withColumn(
        "_lane", F.pmod(F.xxhash64(left_id_col), F.lit(4 * num_partitions))
    )
    salted_keys = [*keys, "_lane"]
    replicated_df = salted_df.select(*salted_keys).distinct().join(right_df, list(keys))
    return (
        salted_df.repartition(num_partitions, *salted_keys)
        .join(replicated_df.repartition(num_partitions, *salted_keys), salted_keys)
        .drop("_lane")
    )


def bloom_prefilter(
    rows: DataFrame, keys: Sequence[Column | str], wanted: DataFrame
) -> DataFrame:
    """Keep rows whose ``keys`` appear in ``wanted``, plus a few false positives, without shuffling ``rows``.

    Key types must match on both sides. The Bloom filter is broadcast as a table of its non-zero words, so its size is
    bounded regardless of the size of ``wanted``.
    """

    def get_word_index_and_mask(*keys: Column | str) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*keys)
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52)
        )
        masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        return F.pmod(key_hash, F.lit(BLOOM_FILTER_WORDS)), reduce(
            lambda left, right: left.bitwiseOR(right), masks
        )

    word_index, mask = get_word_index_and_mask(*wanted.columns)
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = get_word_index_and_mask(*keys)
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def summarise_wanted(
    rows: DataFrame,
    wanted: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Apply the per-key aggregation ``summarise`` to rows whose fixed-width key appears in ``wanted``.

    Other rows are filtered out at the scan, by a broadcast join if the distinct key count is small enough and by a
    Bloom filter otherwise. False positives are removed after aggregation, once skewed keys have been reduced.
    """
    # Check the row count first: it needs no shuffle and often makes the distinct count unnecessary.
    if wanted.count() <= max_broadcast_keys:
        return summarise(rows.join(F.broadcast(wanted), wanted.columns, "left_semi"))
    keys_df = wanted.distinct()
    if keys_df.count() <= max_broadcast_keys:
        return summarise(rows.join(F.broadcast(keys_df), keys_df.columns))
    # Use an inner join because Spark would push a semi join down below a window.
    return summarise(bloom_prefilter(rows, keys_df.columns, keys_df)).join(
        keys_df, keys_df.columns
    )
