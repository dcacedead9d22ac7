"""Entry points for the streaming jobs.

Each job processes the available data, stops, and returns its table. Rerunning it with the same ``store_dir`` resumes
from its checkpoint. Set ``every`` to a trigger interval such as '1 minute' to keep it running.
"""

from pyspark.sql import DataFrame, SparkSession

from quaywatch.plans.regression.error_rates import BASELINE_COLUMNS
from quaywatch.plans.review.assessments import EDIT_EVENT_COLUMN
from quaywatch.sources.schemas import (
    ASSESSMENTS,
    DETECTION_QUERIES,
    REGISTRY,
    SNAPSHOTS,
)
from quaywatch.sources.stage import resolve_stage_schema
from quaywatch.sources.store import Store, open_store
from quaywatch.sources.tables import stream_table
from quaywatch.streaming.assessments import create_assessment_writer
from quaywatch.streaming.benchmark_progress import (
    PROGRESS_TABLE,
    create_progress_writer,
)
from quaywatch.streaming.detection_counts import COUNTS_TABLE, create_count_writer
from quaywatch.streaming.error_rates import create_snapshot_writer
from quaywatch.streaming.file_load import create_file_load_writer
from quaywatch.streaming.running import run_stream


def stream_landed_files(
    spark: SparkSession,
    stage_dir: str,
    table: str,
    store_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    columns: str | None = None,
) -> DataFrame:
    """Load staged CSV files into a stored table as they land, each exactly once.

    ``columns`` is a DDL schema such as 'id bigint, name string'. It is only required when the files were written by
    another tool and the table has no known schema.
    """
    store = Store(spark, store_dir)
    schema = resolve_stage_schema(spark, stage_dir, table, columns)
    if not store.has(table):
        store.create(table, schema)
    run_stream(
        create_file_load_writer(store, table, stage_dir, schema, files_per_batch),
        store.root,
        table,
        every,
    )
    return store.read(table)


def stream_daily_error_rate(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Build daily error snapshots from the statement stream, appending each day once, when it is finalized."""
    store = Store(spark, store_dir)
    statements = stream_table(spark, data_dir, "query_history", files_per_batch)
    run_stream(create_snapshot_writer(statements, store), store.root, SNAPSHOTS, every)
    return store.read(SNAPSHOTS).drop("created_at", *BASELINE_COLUMNS)


def stream_assessment_upserts(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert assessments from the edit stream, handling late and duplicate events."""
    store = open_store(spark, store_dir, data_dir, REGISTRY, ASSESSMENTS)
    events = stream_table(spark, data_dir, "notice_events", files_per_batch)
    run_stream(create_assessment_writer(events, store), store.root, ASSESSMENTS, every)
    return store.read(ASSESSMENTS).drop(EDIT_EVENT_COLUMN)


def stream_detection_counts(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Match the statement stream against the saved patterns and maintain daily match counts per notice."""
    store = open_store(spark, store_dir, data_dir, DETECTION_QUERIES)
    statements = stream_table(spark, data_dir, "query_history", files_per_batch)
    run_stream(create_count_writer(statements, store), store.root, COUNTS_TABLE, every)
    return store.read(COUNTS_TABLE)


def stream_benchmark_progress(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Track cumulative calls, failures and latency per level from the call records of running benchmarks."""
    store = Store(spark, store_dir)
    records = stream_table(spark, data_dir, "benchmark_results", files_per_batch)
    run_stream(
        create_progress_writer(records, store), store.root, PROGRESS_TABLE, every
    )
    return store.read(PROGRESS_TABLE)
