"""Readers for input tables (one ``<name>.parquet`` file or folder each) and helpers for small DataFrames."""

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from quaywatch.sources.filesystem import join_path, escape_glob_path
from quaywatch.sources.schemas import SCHEMAS


def get_schema(name: str) -> StructType:
    """Return the declared schema of a table."""
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema when available to avoid opening a file for schema inference."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(escape_glob_path(join_path(data_dir, f"{name}.parquet")))


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes every file once, oldest first.

    By default Spark skips files over a week older than the newest, such as late copies with preserved timestamps.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream that picks up files as they are added."""
    # The file source rejects a plain path to a single file, but accepts a glob that matches a file or a folder.
    pattern = join_path(escape_glob_path(data_dir), f"{{{name}.parquet}}")
    return create_file_stream_reader(spark, get_schema(name), files_per_batch).parquet(
        pattern
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def create_arrow_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so executors need no Python workers to read them."""
    if not rows:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.table([list(column) for column in zip(*rows)], names=schema.names), schema
    )


def iter_row_batches(df: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    """Fetch rows in batches of ``batch_size``. Intended for values only the driver can use: paths and SQL text."""
    row_iterator = df.toLocalIterator()
    while batch := list(islice(row_iterator, batch_size)):
        yield batch
