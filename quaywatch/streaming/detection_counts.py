"""Daily match counts per notice from a stream of statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quaywatch.operators.joins import lookup_join
from quaywatch.plans.detection.exposure import (
    aggregate_daily_matches,
    get_monitored_notices,
)
from quaywatch.sources.schemas import DETECTION_QUERIES, PRIMARY_KEYS
from quaywatch.sources.store import Store
from quaywatch.sources.workspace import cached

COUNTS_TABLE = "detection_counts"


def merge_counts(stored_counts: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Return updated totals for the notices and dates in a micro-batch by adding in their stored counts."""
    combined_counts = stored_counts.join(
        batch_counts, PRIMARY_KEYS[COUNTS_TABLE], "left_semi"
    ).unionByName(batch_counts)
    return combined_counts.groupBy(*PRIMARY_KEYS[COUNTS_TABLE]).agg(
        F.sum("affected_queries").alias("affected_queries"),
        F.sum("failed_queries").alias("failed_queries"),
        F.max("last_seen").alias("last_seen"),
    )


def create_count_writer(statements: DataFrame, store: Store) -> DataStreamWriter:
    """Create a writer that adds each micro-batch's matches to the stored counts, using the latest saved patterns.

    The table is the only state, so late statements are always counted. The batch ID is committed with the counts,
    which makes a replayed batch a no-op.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        if batch_id <= store.last_batch(COUNTS_TABLE):
            return
        monitored_notices = get_monitored_notices(store.read(DETECTION_QUERIES))
        notice_counts = lookup_join(
            monitored_notices,
            aggregate_daily_matches(monitored_notices, batch_df),
            ["pattern"],
            "inner",
        ).drop("pattern")
        with cached(notice_counts) as batch_counts, store.transaction():
            store.upsert(
                COUNTS_TABLE, merge_counts(store.read(COUNTS_TABLE), batch_counts)
            )
            store.mark_batch(COUNTS_TABLE, batch_id)

    return statements.select(
        "query_id", "query_text", "start_time", "error_code"
    ).writeStream.foreachBatch(upsert_batch)
