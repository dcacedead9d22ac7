"""CSV readers and writers that round-trip data losslessly.

The dialect is RFC 4180 with LF line endings: a header row, fields quoted as needed and quotes escaped by doubling. Null
is an empty field and an empty string is ``""``, so no null sentinel is reserved. External files may use CRLF.
"""

from collections.abc import Sequence
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quaywatch.sources.filesystem import escape_glob_paths

_CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # Up to twice as fast as gzip's default level, at the cost of about 7% larger files.
    "zlib.compress.level": "FOUR",
}

_FILE_SOURCE_OPTIONS = {
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
    "recursiveFileLookup": True,
}

# Row widths are bucketed in steps of about 9%. Each width class costs an extra pass, so a split must reduce the file
# count by at least _MIN_SPLIT_SAVINGS_RATIO.
_STEPS_PER_DOUBLING = 8
_MAX_WIDTH_CLASSES = 4
_MIN_SPLIT_SAVINGS_RATIO = 0.05

# Maximum serialized size in bytes for a value of each type.
_MAX_BYTES_BY_TYPE = {
    "boolean": 5,
    "byte": 4,
    "short": 6,
    "integer": 11,
    "long": 20,
    "float": 16,
    "double": 25,
    "date": 14,
    "timestamp_ntz": 29,
    "timestamp": 35,
}


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read CSV files or folders. Headers must match the schema's columns in order, ignoring case.

    Without a schema, all columns are read as strings. A malformed row or corrupt file fails the read.
    """
    reader = spark.read.options(**_CSV_DIALECT, **_FILE_SOURCE_OPTIONS).options(
        multiLine=True,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
        # Spark maps empty fields to this sentinel and then to null. A value found in no file keeps "" an empty string.
        nullValue=uuid4().hex,
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(escape_glob_paths(paths))


def build_quote_check(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return an empty DataFrame with a ``file_path`` column that raises on evaluation if a file has unbalanced quotes.

    Spark's parser treats an unclosed quote as a field that extends to the end of the file.
    """
    lines = (
        spark.read.options(**_FILE_SOURCE_OPTIONS)
        .format("text")
        .load(escape_glob_paths(paths))
    )
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    unbalanced_files = (
        lines.filter(quote_count % 2 == 1)
        .groupBy("_metadata.file_path")
        .count()
        .filter(F.col("count") % 2 == 1)
    )
    error_expr = F.raise_error(
        F.concat(F.lit("a quote is never closed in "), "file_path")
    )
    return unbalanced_files.select(error_expr.cast("string").alias("file_path"))


def read_validated_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read files with :func:`read_csv` and eagerly run :func:`build_quote_check`. Use for externally written files."""
    df = read_csv(spark, paths, schema)
    build_quote_check(spark, paths).collect()
    return df


def write_csv(
    df: DataFrame,
    folder: str,
    compression: str = "gzip",
    max_file_bytes: int | None = None,
) -> None:
    """Append ``df`` to a flat folder of CSV files with headers, each at most ``max_file_bytes`` before compression.

    Spark can only limit files by row count, so rows are grouped into a few width classes, each written with a
    ``maxRecordsPerFile`` based on its widest row. This takes several passes, so ``df`` must be deterministic. The rows
    are not shuffled or sorted.
    """
    if (
        len(df.columns) == 1
        and not df.filter(_quoted_column(df.schema[0]).isNull()).isEmpty()
    ):
        raise ValueError(
            "a null in a table's only column would be a blank line, which readers skip"
        )

    def write(output_df: DataFrame, **options: int) -> None:
        output_df.write.mode("append").options(
            **WRITE_OPTIONS, **options, compression=compression
        ).csv(folder)

    if max_file_bytes is None:
        return write(df)
    max_data_bytes = max_file_bytes - sum(
        len(name.replace('"', '""').encode()) + 3 for name in df.columns
    )
    row_bytes = sum(map(_estimate_field_bytes, df.schema))
    for prev_width, max_width in pairwise(
        [0, *_compute_class_widths(df, row_bytes, max_data_bytes)]
    ):
        write(
            df.filter(row_bytes.between(prev_width + 1, max_width)),
            maxRecordsPerFile=max_data_bytes // max_width,
        )


def _compute_class_widths(
    df: DataFrame, row_bytes: Column, max_data_bytes: int
) -> list[int]:
    """Return each class's maximum row width in ascending order, splitting classes greedily to reduce the file count."""
    bucket = F.floor(F.log2(row_bytes) * _STEPS_PER_DOUBLING).alias("step")
    histogram = dict(
        df.groupBy(bucket).agg(F.max(row_bytes), F.count("*")).drop("step").collect()
    ) or {1: 0}
    widths = {max(histogram)}
    if max(histogram) > max_data_bytes:
        raise ValueError(
            f"a row of up to {max(histogram)} bytes does not fit under the file size cap"
        )

    def estimate_file_count(widths: set[int]) -> float:
        file_counts = (
            count
            / (max_data_bytes // min(width for width in widths if width >= row_width))
            for row_width, count in histogram.items()
        )
        return sum(file_counts) + len(widths)

    while len(widths) < _MAX_WIDTH_CLASSES:
        best_split = min(
            (widths | {width} for width in sorted(histogram)), key=estimate_file_count
        )
        if estimate_file_count(best_split) > (
            1 - _MIN_SPLIT_SAVINGS_RATIO
        ) * estimate_file_count(widths):
            break
        widths = best_split
    return sorted(widths)


def _quoted_column(field: StructField) -> Column:
    return F.col("`" + field.name.replace("`", "``") + "`")


def _estimate_field_bytes(field: StructField) -> Column:
    """Return an upper bound on the serialized size of a field, including its delimiter."""
    value = _quoted_column(field)
    type_name = field.dataType.typeName()
    if isinstance(field.dataType, StringType):
        width = F.octet_length(F.replace(value, F.lit('"'), F.lit('""'))) + 2
    elif type_name == "decimal":
        width = F.lit(field.dataType.precision + 3)
    else:
        width = F.lit(_MAX_BYTES_BY_TYPE[type_name])
    return F.when(value.isNull(), 0).otherwise(width).cast("bigint") + 1
