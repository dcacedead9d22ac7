"""Load, preview and compact folders of CSV files."""

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quaywatch.operators.merges import find_new_rows
from quaywatch.plans.staging.listings import MIN_TARGET_FILE_BYTES
from quaywatch.sources.csv_files import build_quote_check, read_validated_csv, read_csv
from quaywatch.sources.stage import list_files, overwrite_stage
from quaywatch.sources.store import Store
from quaywatch.sources.tables import create_empty_df, iter_row_batches, create_arrow_df

Folders = str | Sequence[str]

FILE_VERSION_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp_ntz"

# Spark's reader takes its paths as a list, so a large backlog is read in batches.
FILES_PER_READ = 20_000

# Upper compaction target and maximum file size, as multiples of the minimum target file size.
_AIM, _LARGEST = 2.0, 2.5


def get_load_history_table_name(table: str) -> str:
    """Return the name of the table that tracks the file versions loaded into ``table``."""
    return f"{table}_loaded_files"


def reset_target_table(store: Store, table: str, schema: StructType) -> None:
    """Create or truncate a target table and clear its load history."""
    with store.transaction():
        store.create(table, schema)
        store.create(
            get_load_history_table_name(table), StructType.fromDDL(FILE_VERSION_SCHEMA)
        )


def _append_files(
    store: Store, table: str, paths: Folders, listing: DataFrame, schema: StructType
) -> DataFrame:
    """Append CSV files to a table and record them in its load history, validating quotes during the write."""
    validated_listing = listing.unionByName(
        build_quote_check(store.spark, paths), allowMissingColumns=True
    )
    return store.write_all(
        append={
            table: read_csv(store.spark, paths, schema),
            get_load_history_table_name(table): validated_listing,
        }
    )[table]


def load_new_files(
    store: Store,
    table: str,
    files: DataFrame,
    schema: StructType,
    files_per_read: int = FILES_PER_READ,
) -> DataFrame:
    """Append the listed files to a table, skipping those already loaded with the same size and modification time.

    Data and load history are committed atomically, so a failed load adds nothing and retries are idempotent. Returns
    the appended rows.
    """
    spark = store.spark
    history_table = get_load_history_table_name(table)
    if store.has(history_table):
        files = find_new_rows(store.read(history_table), files, files.columns)
    appended_df = create_empty_df(spark, schema)
    with store.transaction():
        if not store.has(table):
            store.create(table, schema)
        for batch in iter_row_batches(files, files_per_read):
            paths, listing = [file.file_path for file in batch], create_arrow_df(
                spark, batch, files.schema
            )
            appended_df = appended_df.unionByName(
                _append_files(store, table, paths, listing, schema)
            )
    return appended_df


def load_folder(
    store: Store,
    table: str,
    folders: Folders,
    schema: StructType,
    force: bool = False,
    files_per_read: int = FILES_PER_READ,
) -> DataFrame:
    """Run :func:`load_new_files` on the files under ``folders``. With ``force``, append all files in a single read."""
    files = list_files(store.spark, folders)
    if force:
        return _append_files(store, table, folders, files, schema)
    return load_new_files(store, table, files, schema, files_per_read)


def build_load_report(
    appended_df: DataFrame,
    table: DataFrame | Sequence[DataFrame],
    *control_totals: Column,
) -> DataFrame:
    """Build a one-row report with ``rows_loaded`` and the target's post-load ``table_rows`` and control totals.

    If the control totals are sums or counts, the target can be passed as its :meth:`Store.parts`. Each part is
    aggregated separately, like the appended rows, so a query over several load reports scans each stored folder once.
    """
    parts = [table] if isinstance(table, DataFrame) else table
    load_stats, *part_stats = (
        df.select(F.count("*").alias("table_rows"), *control_totals)
        for df in (appended_df, *parts)
    )
    table_stats = reduce(DataFrame.union, part_stats).withColumn(
        "_in_table", F.lit(True)
    )
    all_stats = table_stats.union(load_stats.withColumn("_in_table", F.lit(False)))
    in_table = F.col("_in_table")
    agg_func = F.sum if len(parts) > 1 else partial(F.first, ignorenulls=True)
    return all_stats.select(
        F.sum(F.when(~in_table, F.col("table_rows"))).alias("rows_loaded"),
        *(
            agg_func(F.when(in_table, F.col(name))).cast(dtype).alias(name)
            for name, dtype in load_stats.dtypes
        ),
    )


def get_folder_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of data files under a folder and their total size in bytes."""
    return tuple(
        list_files(spark, folder)
        .select(F.count("*"), F.zeroifnull(F.sum("size_bytes")))
        .first()
    )


def preview_fields(
    spark: SparkSession, folders: Folders, num_fields: int = 3, num_rows: int = 10
) -> DataFrame:
    """Preview staged files without a schema, returning the leading columns as ``field_1``, ``field_2``, etc."""
    records = read_csv(spark, folders)
    records = records.toDF(*(f"field_{i}" for i in range(1, len(records.columns) + 1)))
    preview_columns = [f"field_{i}" for i in range(1, num_fields + 1)]
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in preview_columns[len(records.columns) :]
    }
    return records.withColumns(missing_columns).select(*preview_columns).limit(num_rows)


def read_records_for_compaction(
    spark: SparkSession, folders: Folders, columns: Sequence[str], smallest: int
) -> DataFrame:
    """Read all records as strings, partitioned to produce output files of 1 to 2.5 times ``smallest`` bytes.

    Whole files are packed into partitions by size, and the last partition may be undersized. Only records from
    oversized files are shuffled, because gzip files are not splittable.
    """
    size = F.col("size_bytes")
    max_file_bytes = int(_LARGEST * smallest)
    packable_size = F.when(size <= max_file_bytes, size)
    oversized_size = F.when(size > max_file_bytes, size)
    size_stats = (
        list_files(spark, folders)
        .select(F.sum(packable_size), F.max(packable_size), F.sum(oversized_size))
        .first()
    )
    packable_bytes, max_packable_bytes, oversized_bytes = (
        value or 0 for value in size_stats
    )

    def estimate_file_count(total_bytes: int) -> int:
        return max(1, math.ceil(total_bytes / (_AIM * smallest)))

    # These settings control file packing in the scan. Use a separate session so they don't affect other jobs.
    scan_session = spark.newSession()
    partition_bytes = (
        packable_bytes // estimate_file_count(packable_bytes) + max_packable_bytes + 1
    )
    scan_session.conf.set(
        "spark.sql.files.maxPartitionBytes", min(partition_bytes, max_file_bytes)
    )
    scan_session.conf.set("spark.sql.files.openCostInBytes", 0)
    scan_session.conf.set("spark.sql.files.minPartitionNum", 1)
    records = read_validated_csv(
        scan_session,
        folders,
        StructType([StructField(name, StringType()) for name in columns]),
    )
    if not oversized_bytes:
        return records
    is_oversized = F.col("_metadata.file_size") > max_file_bytes
    return records.filter(~is_oversized).union(
        records.filter(is_oversized).repartition(estimate_file_count(oversized_bytes))
    )


def compact_folder(
    spark: SparkSession,
    folders: Folders,
    schema: StructType,
    stage_dir: str | None = None,
    smallest: int = MIN_TARGET_FILE_BYTES,
) -> str:
    """Compact the files under ``folders`` into target-sized files on a stage and return the output folder.

    Every header must match the schema's columns. Values are not cast or reformatted, and source files are not deleted.
    """
    return overwrite_stage(
        read_records_for_compaction(spark, folders, schema.names, smallest),
        stage_dir,
        schema=schema,
    )
