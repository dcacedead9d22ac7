"""Incremental ingestion of CSV files as they land on a stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quaywatch.plans.staging.loading import load_new_files
from quaywatch.sources.filesystem import escape_glob_path
from quaywatch.sources.stage import to_file_listing, list_files, get_stage_folders
from quaywatch.sources.store import Store
from quaywatch.sources.tables import create_file_stream_reader
from quaywatch.sources.versions import get_version_files_glob

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def create_file_load_writer(
    store: Store,
    table: str,
    stage_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataStreamWriter:
    """Create a writer that appends each staged file to a stored table exactly once. A malformed file fails its batch.

    The stream tracks file arrivals, and each micro-batch uses the regular load path and its validation. Unloads are
    picked up only once committed, so partially written or superseded unloads are never loaded.
    """
    spark = store.spark

    def stream_file_listing(path: str, is_data: bool) -> DataFrame:
        reader = create_file_stream_reader(
            spark, StructType.fromDDL(_BINARY_FILE_SCHEMA), files_per_batch
        )
        files = reader.load(path, "binaryFile", recursiveFileLookup=True)
        return to_file_listing(files).withColumn("is_data", F.lit(is_data))

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.refresh()
        files = batch_df.filter("is_data").drop("is_data")
        for unload_dir in get_stage_folders(spark, stage_dir)[1:]:
            files = files.union(list_files(spark, unload_dir))
        load_new_files(store, table, files, schema)

    data_files = stream_file_listing(escape_glob_path(stage_dir), True)
    version_files = stream_file_listing(get_version_files_glob(stage_dir), False)
    return data_files.union(version_files).writeStream.foreachBatch(load_batch)
