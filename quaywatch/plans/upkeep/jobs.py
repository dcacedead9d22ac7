"""Entry points for inspecting and maintaining stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quaywatch.plans.detection.saved_queries import get_rejected_saves
from quaywatch.plans.notices.bundles import get_rejected_requests
from quaywatch.plans.notices.forms import get_rejected_forms
from quaywatch.plans.notices.sync import TRACKER_TABLES, reset_tracker
from quaywatch.plans.review.assessments import get_rejected_edits
from quaywatch.sources.schemas import ASSESSMENTS, DETECTION_QUERIES, REGISTRY
from quaywatch.sources.store import Store, read_current_table, open_store
from quaywatch.sources.tables import read_table, create_arrow_df


def tracker_table_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the row count of each notice tracker table."""
    return open_store(
        spark, store_dir, data_dir, REGISTRY, ASSESSMENTS, DETECTION_QUERIES
    ).row_counts(TRACKER_TABLES)


def rejected_notice_events(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return rejected requests, forms, edits and saves with their rejection reasons, without modifying the store."""
    events = read_table(spark, data_dir, "notice_events")
    registry = read_current_table(spark, data_dir, REGISTRY, store_dir)
    rejected_dfs = (
        get_rejected_requests(events),
        get_rejected_forms(events),
        get_rejected_edits(events, registry),
        get_rejected_saves(events, registry),
    )
    return reduce(DataFrame.unionByName, rejected_dfs)


def clear_tracker(spark: SparkSession, store_dir: str) -> DataFrame:
    """Truncate all notice tracker tables except settings and return the resulting row counts."""
    store = Store(spark, store_dir)
    reset_tracker(store)
    return store.row_counts(TRACKER_TABLES)


def stored_table(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """Read a table from a store."""
    return Store(spark, store_dir).read(table)


def compact_table(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """Compact the small files left by repeated appends to a table and return its row count."""
    store = Store(spark, store_dir)
    store.compact(table)
    return store.row_counts([table])


def unused_folders(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the store folders that no table references. They are safe to delete once no job is running."""
    folders = [(folder,) for folder in Store(spark, store_dir).unused_folders()]
    return create_arrow_df(spark, folders, StructType.fromDDL("folder string"))
