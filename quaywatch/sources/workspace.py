"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quaywatch.sources.filesystem import join_path, escape_glob_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="quaywatch-")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return join_path(get_shared_folder(spark), "quaywatch", f"{prefix}-{uuid4().hex}")


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write the rows to Parquet and read them back, to avoid recomputing expensive or nondeterministic results."""
    spark = rows.sparkSession
    folder = make_temp_path(spark, prefix)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(folder))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
