"""Set-based inserts and upserts for tables with a unique key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NUM_ID_BUCKETS = 4096


def find_new_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in the target, i.e. the rows an insert-only merge would add.

    Uses a left outer join because Spark pushes an anti join below an upstream window that would have reduced key skew.
    """
    existing_keys = target_df.select(*keys, F.lit(True).alias("_present"))
    return (
        source_df.join(existing_keys, list(keys), "left")
        .filter(F.col("_present").isNull())
        .select(*source_df.columns)
    )


def upsert_in_order(
    target_df: DataFrame, batches: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return the target with each batch upserted in order, so later batches take precedence for the same key.

    Conflicts between batches are resolved separately, so the target is only filtered. If the batches are small, the
    target is not shuffled.
    """
    indexed_batches = (
        batch.withColumn("_turn", F.lit(index)) for index, batch in enumerate(batches)
    )
    updates_df = reduce(DataFrame.unionByName, indexed_batches)
    unchanged_df = target_df.join(updates_df, list(keys), "left_anti").select(
        *target_df.columns
    )
    if len(batches) > 1:
        latest_batch_index = F.max("_turn").over(Window.partitionBy(*keys))
        updates_df = updates_df.withColumn("_last_turn", latest_batch_index).filter(
            F.col("_turn") == F.col("_last_turn")
        )
    return unchanged_df.unionByName(updates_df.select(*target_df.columns))


def align_to_schema(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Select and cast source columns to match the target schema, filling missing columns with null."""
    source_columns = set(source_df.columns)
    return source_df.select(
        *(
            (F.col(name) if name in source_columns else F.lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in target_df.dtypes
        )
    )


def assign_surrogate_ids(
    source_df: DataFrame, target_df: DataFrame, id_col: str, key: str
) -> DataFrame:
    """Assign each source row an ID above the target's maximum. IDs have gaps but are deterministic across retries.

    Rows are hashed into n buckets by their unique ``key``, and bucket i uses the offsets i, i + n, i + 2n and so on,
    which avoids numbering all rows in a single partition.
    """
    max_id = target_df.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    bucket = F.pmod(F.xxhash64(key), F.lit(_NUM_ID_BUCKETS))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(key)).cast("bigint") - 1
    )
    return source_df.withColumn(
        id_col, row_index * _NUM_ID_BUCKETS + bucket + 1
    ).withColumn(id_col, F.col(id_col) + max_id)
