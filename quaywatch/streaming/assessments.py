"""Streaming upserts of edit events into the assessments table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quaywatch.plans.notices.events import filter_by_kind
from quaywatch.plans.review.assessments import apply_edits
from quaywatch.sources.schemas import REJECTED_EVENTS
from quaywatch.sources.store import Store

# Every micro-batch appends a folder of rejected edits, however small, so compact periodically.
_BATCHES_PER_COMPACTION = 25


def create_assessment_writer(events: DataFrame, store: Store) -> DataStreamWriter:
    """Create a writer that upserts each micro-batch of edits.

    Each row records its source edit, so a late or replayed edit never overwrites a newer one.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        apply_edits(store, batch_df)
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            store.compact(REJECTED_EVENTS)

    return (
        filter_by_kind(events, "edit")
        .drop("payload", "form", "detection")
        .writeStream.foreachBatch(upsert_batch)
    )
