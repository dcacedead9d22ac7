"""Entry points for unloading, inspecting and loading staged files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.functions.sizes import GB, MB
from quaywatch.operators.spreading import repartition_for_writing
from quaywatch.plans.staging import listings, loading
from quaywatch.sources.csv_files import read_csv
from quaywatch.sources.stage import (
    list_files,
    overwrite_stage,
    get_stage_folders,
    resolve_stage_schema,
)
from quaywatch.sources.store import Store
from quaywatch.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.get_current_files(read_table(spark, data_dir, "staged_files"))


def bulk_unload_and_load(
    spark: SparkSession,
    data_dir: str,
    table: str = "customer",
    loads: int = 5,
    max_file_bytes: int | None = None,
    stage_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Test a bulk load: unload a table, then force-load its files ``loads`` times into a truncated target table.

    Returns each distinct target row with its count in ``copies``, which reveals any row altered by a load.
    """
    source = repartition_for_writing(read_table(spark, data_dir, table))
    staged_folder = overwrite_stage(source, stage_dir, max_file_bytes=max_file_bytes)
    log.info(
        "staged %d files of %d bytes in all",
        *loading.get_folder_size(spark, staged_folder),
    )
    store = Store(spark, store_dir)
    target_table = f"{table}_copy"
    loading.reset_target_table(store, target_table, source.schema)
    for _ in range(loads):
        loading.load_folder(
            store, target_table, staged_folder, source.schema, force=True
        )
    return (
        store.read(target_table)
        .groupBy(*source.columns)
        .agg(F.count("*").alias("copies"))
    )


def unload_gzip_csv(
    spark: SparkSession,
    data_dir: str,
    table: str = "query_history",
    max_file_bytes: int = GB,
    stage_dir: str | None = None,
) -> DataFrame:
    """Unload a table to size-capped gzip CSV files and read them back."""
    source = repartition_for_writing(read_table(spark, data_dir, table))
    return read_csv(
        spark,
        overwrite_stage(source, stage_dir, max_file_bytes=max_file_bytes),
        source.schema,
    )


def stage_any_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "orders",
    max_file_bytes: int = 16 * MB,
    stage_dir: str | None = None,
    compacted_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Unload any Parquet table to size-capped files, compact and load them, and return the loaded copy.

    Uses the source schema. The target is truncated and loaded in one transaction, so a failed load leaves it unchanged.
    """
    source = read_table(spark, data_dir, table)
    staged_folder = overwrite_stage(source, stage_dir, max_file_bytes=max_file_bytes)
    log.info(
        "staged %d files of %d bytes in all",
        *loading.get_folder_size(spark, staged_folder),
    )
    compacted_folder = loading.compact_folder(
        spark, staged_folder, source.schema, compacted_dir
    )
    log.info(
        "compacted them to %d files of %d bytes in all",
        *loading.get_folder_size(spark, compacted_folder),
    )
    store = Store(spark, store_dir)
    target_table = f"{table}_copy"
    with store.transaction():
        loading.reset_target_table(store, target_table, source.schema)
        loading.load_folder(
            store, target_table, compacted_folder, source.schema, force=True
        )
    return store.read(target_table)


def list_stage(spark: SparkSession, stage_dir: str) -> DataFrame:
    """List the files of a stage or an export with their sizes and modification times."""
    return list_files(spark, get_stage_folders(spark, stage_dir))


def preview_stage(
    spark: SparkSession, stage_dir: str, fields: int = 3, rows: int = 10
) -> DataFrame:
    """Preview the first fields of a few staged records to check column alignment before loading."""
    return loading.preview_fields(
        spark, get_stage_folders(spark, stage_dir), fields, rows
    )


def load_stage(
    spark: SparkSession,
    stage_dir: str,
    table: str,
    store_dir: str,
    force: bool = False,
    columns: str | None = None,
) -> DataFrame:
    """Incrementally load new staged files into a stored table and return the loaded and total row counts.

    ``columns`` is a DDL schema such as 'id bigint, name string'. It is only required for files written by other tools
    when the table's schema is unknown.
    """
    store = Store(spark, store_dir)
    schema = resolve_stage_schema(spark, stage_dir, table, columns)
    appended = loading.load_folder(
        store, table, get_stage_folders(spark, stage_dir), schema, force
    )
    return loading.build_load_report(appended, store.read(table))


def compact_staged_files(
    spark: SparkSession,
    stage_dir: str,
    table: str,
    target_dir: str,
    columns: str | None = None,
) -> DataFrame:
    """Compact a table's staged files into well-sized files on another stage and list the output files."""
    schema = resolve_stage_schema(spark, stage_dir, table, columns)
    return list_files(
        spark,
        loading.compact_folder(
            spark, get_stage_folders(spark, stage_dir), schema, target_dir
        ),
    )


def pending_files(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Use stage listings to identify new or overwritten files that need loading."""
    return listings.classify_load_states(
        read_table(spark, data_dir, "staged_files"), force
    )


def stage_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file count, mean file size and total size of each stage folder."""
    return listings.compute_folder_stats(_read_current_files(spark, data_dir))


def file_size_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each folder's files that are too small, well sized or too large for parallel loading."""
    return listings.summarize_file_sizes(_read_current_files(spark, data_dir))


def unload_file_plan(
    spark: SparkSession,
    data_dir: str,
    caps_mb: Sequence[int] = listings.DEFAULT_FILE_SIZE_CAPS_MB,
) -> DataFrame:
    """Estimate how many files unloading each folder's data would produce, per warehouse size and file size cap."""
    return listings.estimate_unload_files(_read_current_files(spark, data_dir), caps_mb)


def thread_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many load threads would be idle for each folder and warehouse size."""
    return listings.compute_thread_utilisation(_read_current_files(spark, data_dir))


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each folder's small files to compaction bins targeting output files of 100 to 250 MB."""
    return listings.assign_compaction_bins(_read_current_files(spark, data_dir))
