"""Test helpers for building small tables, running SQL on them, and comparing results."""

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaywatch.sources import schemas

# The library's table schemas, plus an external table whose schema it does not control.
SCHEMAS = schemas.SCHEMAS | {
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string"""
}

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def make_event(
    event_id: int, kind: str, subject: str | None = None, minute: int = 0, **columns
) -> dict:
    """Build an event log row timestamped ``minute`` minutes after midnight on a fixed date."""
    occurred_at = datetime(2026, 3, 20) + timedelta(minutes=minute)
    return {
        "event_id": event_id,
        "event_kind": kind,
        "occurred_at": occurred_at,
        "subject": subject,
        **columns,
    }


def make_notice(bcr_id: str, **columns) -> dict:
    """Build a notice registry row, deriving ``bundle_id`` from the prefix of ``bcr_id``."""
    return {"bcr_id": bcr_id, "bundle_id": bcr_id.partition("/")[0], **columns}


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(set(record) <= set(schema.names) for record in records)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, columns: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from a DDL schema or a known table name. Columns omitted from dict rows are null."""
    schema = StructType.fromDDL(SCHEMAS.get(columns, columns))
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Append one Parquet part file to each named table under ``folder`` and return the folder path."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        # Streaming queries ignore hidden files, so writing to one and renaming it prevents partial reads.
        temp_path = table_dir / f".{part_path.name}"
        pq.write_table(
            _to_arrow_table(StructType.fromDDL(SCHEMAS[name]), rows), temp_path
        )
        temp_path.rename(part_path)
    return str(folder)


def table_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table's rows with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, *values: str) -> dict:
    """Collect rows into a dict mapping a unique key to a single value, a tuple of values, or the whole row."""
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows), f"{key} is not unique"
    if len(values) == 1:
        return {row[key]: row[values[0]] for row in rows}
    return {
        row[key]: tuple(row[name] for name in values) if values else row for row in rows
    }


def query_duckdb(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles with a tolerance."""

    def sort_rows(rows: DataFrame | list[dict]) -> list[dict]:
        def sort_key(row: dict) -> tuple:
            doubles = [value for value in row.values() if isinstance(value, float)]
            return [
                repr(value) for value in row.values() if not isinstance(value, float)
            ], doubles

        return sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert list(row) == list(expected_row)
        diff = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not diff, f"(got, wanted) {diff} in {row}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final adaptive (AQE) plan if the query has already run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return get_physical_plan(df)


def get_pushed_filters(df: DataFrame) -> str:
    """Return the filters pushed down to the query's scans."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return "\n".join(
            re.findall(r"PushedFilters: \[.*?\]", get_physical_plan(df.select("*")))
        )
