"""Transactional Parquet tables that persist between job runs."""

from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaywatch.operators.merges import upsert_in_order
from quaywatch.sources.filesystem import Folder, join_path, escape_glob_path
from quaywatch.sources.schemas import PRIMARY_KEYS, SCHEMAS
from quaywatch.sources.tables import create_empty_df, read_table, get_schema
from quaywatch.sources.versions import Versions
from quaywatch.sources.workspace import make_temp_path

# Upserts are merged on read, so compact the table once this many have accumulated.
MAX_PENDING_UPSERTS = 16

# Fan-in for tiered compaction: this many appended folders in one tier are merged into one folder in the next.
FOLDERS_PER_MERGE = 32

Tables = Mapping[str, DataFrame] | None


class Store:
    """Named tables under a common root, each stored as immutable Parquet folders.

    Reading an unwritten table returns its ``initial`` rows, if any, or an empty DataFrame with its declared schema.
    Reads return snapshots that are unaffected by later writes, so a table can be overwritten from its own data.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, initial: Tables = None
    ):
        self.spark = spark
        self.root = str(root or make_temp_path(spark, "store"))
        self.initial = dict(initial or {})
        self._versions = Versions(spark, self.root)
        self._pending: dict[str, dict] | None = None

    def _entry(self, name: str) -> dict:
        return (self._pending or {}).get(name) or self._versions.current.get(name, {})

    def _update(self, name: str, **changes) -> None:
        with self.transaction():
            self._pending[name] = {**self._entry(name), **changes}

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(name)["schema"])
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = (
            escape_glob_path(join_path(self.root, name, folder)) for folder in folders
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, name: str, rows: DataFrame, **options: int) -> str:
        folder = uuid4().hex
        rows.write.options(**options).parquet(join_path(self.root, name, folder))
        return folder

    def _add(self, name: str, rows: DataFrame, folder_type: str) -> DataFrame:
        """Write the rows to a new folder in the table's ``parts`` or ``upserts``, initializing the table if needed."""
        with self.transaction():
            if not self.has(name) and name in self.initial:
                self.replace(name, self.initial[name])
            elif not self.has(name):
                self.create(name, rows.schema)
            schema = StructType.fromJson(self._entry(name)["schema"])
            expected_types = {
                field.name: field.dataType.simpleString() for field in schema
            }
            if not expected_types.items() <= dict(rows.dtypes).items():
                raise ValueError(
                    f"table {name} has the columns {expected_types}, not {dict(rows.dtypes)}"
                )
            merged_schema = StructType(
                [
                    *schema,
                    *(
                        field
                        for field in rows.schema
                        if field.name not in expected_types
                    ),
                ]
            )
            folder = self._write(name, rows.select(*merged_schema.names))
            self._update(
                name,
                schema=merged_schema.jsonValue(),
                **{folder_type: [*self._entry(name)[folder_type], folder]},
            )
            return self._scan(name, [folder])

    def _merge_appends(self, name: str) -> None:
        """Increment the append count and compact the newest folders whenever a tier is full.

        Both the folder count and write amplification grow logarithmically with the number of appends.
        """
        append_count = self._entry(name).get("appends", 0) + 1
        self._update(name, appends=append_count)
        while append_count % FOLDERS_PER_MERGE == 0:
            parts = self._entry(name)["parts"]
            merged_folder = self._write(
                name, self._scan(name, parts[-FOLDERS_PER_MERGE:]).hint("rebalance")
            )
            self._update(name, parts=[*parts[:-FOLDERS_PER_MERGE], merged_folder])
            append_count //= FOLDERS_PER_MERGE

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made inside the block atomically, or discard them if it raises."""
        if self._pending is not None:
            yield
            return
        self._pending = {}
        try:
            yield
            if self._pending:
                self._versions.publish(self._pending)
        finally:
            self._pending = None

    def refresh(self) -> None:
        """Load changes committed by other runs. Long-running jobs call this before each step."""
        self._versions.refresh()

    def has(self, name: str) -> bool:
        """Return whether the table has been created or written to."""
        return "parts" in self._entry(name)

    def read(self, name: str) -> DataFrame:
        """Return the current snapshot of the table."""
        if self.has(name):
            base_df = self._scan(name, self._entry(name)["parts"])
            upsert_dfs = [
                self._scan(name, [folder]) for folder in self._entry(name)["upserts"]
            ]
            return (
                upsert_in_order(base_df, upsert_dfs, PRIMARY_KEYS[name])
                if upsert_dfs
                else base_df
            )
        if name in self.initial:
            return self.initial[name]
        if name not in SCHEMAS:
            raise LookupError(f"{self.root} has no table {name}")
        return create_empty_df(self.spark, get_schema(name))

    def parts(self, name: str) -> list[DataFrame]:
        """Return the current snapshot as one DataFrame per folder, or as a single one if upserts are pending."""
        entry = self._entry(name)
        if len(entry.get("parts", [])) < 2 or entry["upserts"]:
            return [self.read(name)]
        return [self._scan(name, [folder]) for folder in entry["parts"]]

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table, or truncate it if it exists."""
        self._update(name, schema=schema.jsonValue(), parts=[], upserts=[], appends=0)

    def replace(self, name: str, rows: DataFrame, **options: int) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored. ``options`` are passed to the Parquet writer."""
        folder = self._write(name, rows, **options)
        self._update(
            name, schema=rows.schema.jsonValue(), parts=[folder], upserts=[], appends=0
        )
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows, creating the table if needed, and return them as stored. New columns extend the schema."""
        with self.transaction():
            written_df = self._add(name, rows, "parts")
            self._merge_appends(name)
        return written_df

    def upsert(self, name: str, rows: DataFrame) -> DataFrame:
        """Upsert rows by the table's primary key. Only the upserted rows are written and returned."""
        with self.transaction():
            written_df = self._add(name, rows, "upserts")
            if len(self._entry(name)["upserts"]) >= MAX_PENDING_UPSERTS:
                self.compact(name)
        return written_df

    def write_all(
        self, replace: Tables = None, append: Tables = None, upsert: Tables = None
    ) -> dict[str, DataFrame]:
        """Write to several distinct tables in one transaction and return the rows written to each.

        The writes run concurrently so that small ones can use idle cores.
        """
        tables_by_operation = {
            self.replace: replace,
            self.append: append,
            self.upsert: upsert,
        }
        with self.transaction(), ThreadPoolExecutor() as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(operation), name, df
                )
                for operation, tables in tables_by_operation.items()
                for name, df in (tables or {}).items()
            }
            return {name: future.result() for name, future in futures.items()}

    def compact(self, name: str) -> None:
        """Rewrite a table as one folder of well-sized files."""
        self.replace(name, self.read(name).hint("rebalance"))

    def last_batch(self, name: str) -> int:
        """Return the ID of the last micro-batch marked as applied to the table, or -1 if there is none."""
        return self._entry(name).get("batch", -1)

    def mark_batch(self, name: str, batch_id: int) -> None:
        """Mark a micro-batch as applied to the table. Call this in the transaction that writes the batch."""
        self._update(name, batch=batch_id)

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return one row per table with its ``table_name`` and ``row_count``."""
        counts = (self.read(name).select(F.lit(name), F.count("*")) for name in names)
        return reduce(DataFrame.union, counts).toDF("table_name", "row_count")

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from earlier versions and failed runs. Deleting them is up to the caller."""
        return [
            join_path(self.root, name, folder)
            for name, entry in self._versions.current.items()
            for folder in Folder(self.spark, join_path(self.root, name)).names()
            if folder not in entry["parts"] + entry["upserts"]
        ]


def open_store(
    spark: SparkSession, store_dir: str | None, data_dir: str, *seed_tables: str
) -> Store:
    """Open the store at ``store_dir``, or a temporary one, seeding any missing ``seed_tables`` from ``data_dir``."""
    store = Store(spark, store_dir)
    store.initial.update(
        {
            name: read_table(spark, data_dir, name)
            for name in seed_tables
            if not store.has(name)
        }
    )
    return store


def read_current_table(
    spark: SparkSession, data_dir: str, name: str, store_dir: str | None
) -> DataFrame:
    """Read a table from the store, falling back to ``data_dir`` if no job has written it."""
    return (
        open_store(spark, store_dir, data_dir, name).read(name)
        if store_dir
        else read_table(spark, data_dir, name)
    )
