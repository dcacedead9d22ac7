"""Staging locations for CSV files to be loaded or consumed by external tools.

A stage contains externally written files and the files from this library's latest unload. Unloads are stored under
``_unloads``, which readers skip as a hidden directory, so superseded unloads are never read by accident.
"""

import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaywatch.functions.dates import from_micros
from quaywatch.sources.csv_files import write_csv
from quaywatch.sources.filesystem import Folder, join_path, escape_glob_paths
from quaywatch.sources.schemas import SCHEMAS
from quaywatch.sources.versions import Versions
from quaywatch.sources.workspace import make_temp_path

log = logging.getLogger(__name__)

_UNLOADS_DIR = "_unloads"
_SPLITS_PER_LISTING_TASK = 1000


def overwrite_stage(
    df: DataFrame,
    stage_dir: str | None = None,
    compression: str = "gzip",
    max_file_bytes: int | None = None,
    schema: StructType | None = None,
) -> str:
    """Replace a stage's current unload with ``df`` as CSV files with headers, and return the output folder.

    Files are written to a new folder that becomes current only after the write completes. A failed unload therefore
    leaves the previous version current, and in-progress loads can finish reading it. ``schema`` is saved for later
    loads and defaults to ``df.schema``. External files cannot be replaced, so a stage with any raises FileExistsError.
    """
    spark = df.sparkSession
    stage_dir = stage_dir or make_temp_path(spark, "stage")
    if external_files := [
        name
        for name in Folder(spark, stage_dir).names()
        if not name.startswith(("_", "."))
    ]:
        raise FileExistsError(
            f"{stage_dir} holds {external_files[0]}, which an unload would not replace; use another stage"
        )
    version_log = Versions(spark, stage_dir)
    unload_dir = join_path(_UNLOADS_DIR, uuid4().hex)
    write_csv(df, join_path(stage_dir, unload_dir), compression, max_file_bytes)
    version_log.publish(
        {"folder": unload_dir, "schema": (schema or df.schema).jsonValue()}
    )
    log.info(
        "the files of %s are now those in %s",
        stage_dir,
        join_path(stage_dir, unload_dir),
    )
    return join_path(stage_dir, unload_dir)


def get_stage_folders(spark: SparkSession, stage_dir: str) -> list[str]:
    """Return the stage root, followed by the latest unload folder if there is one."""
    unload_dir = Versions(spark, stage_dir).current.get("folder")
    return (
        [str(stage_dir), join_path(stage_dir, unload_dir)]
        if unload_dir
        else [str(stage_dir)]
    )


def resolve_stage_schema(
    spark: SparkSession, stage_dir: str, table: str, columns: str | None = None
) -> StructType:
    """Resolve a stage's read schema from the ``columns`` DDL, the latest unload or the table schema, in that order."""
    if not columns and (
        unload_schema := Versions(spark, stage_dir).current.get("schema")
    ):
        return StructType.fromJson(unload_schema)
    if not columns and table not in SCHEMAS:
        raise LookupError(
            f"nothing was unloaded to {stage_dir} and {table} is not a known table; give its columns"
        )
    return StructType.fromDDL(columns or SCHEMAS[table])


def to_file_listing(files: DataFrame) -> DataFrame:
    """Convert ``binaryFile`` source rows to a listing of ``file_path``, ``size_bytes`` and ``modified_at`` (UTC)."""
    modified_at = from_micros(F.unix_micros("modificationTime"))
    return files.select("path", "length", modified_at).toDF(
        "file_path", "size_bytes", "modified_at"
    )


def list_files(spark: SparkSession, folders: str | Sequence[str]) -> DataFrame:
    """List the data files under ``folders`` in :func:`to_file_listing` format, without opening them."""
    listing = to_file_listing(
        spark.read.load(
            escape_glob_paths(folders), "binaryFile", recursiveFileLookup=True
        )
    )
    # Spark plans partitions as if it were reading the file contents. Coalesce to avoid one task per large file.
    return listing.coalesce(
        listing.rdd.getNumPartitions() // _SPLITS_PER_LISTING_TASK + 1
    )
