"""The tracker's event log. Events can be duplicated or arrive out of order; they are ordered by timestamp, then id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.operators.joins import lookup_join
from quaywatch.operators.merges import find_new_rows
from quaywatch.operators.ranking import first_per_group
from quaywatch.sources.schemas import REJECTED_EVENTS
from quaywatch.sources.store import Store

EVENT_ORDER = ("occurred_at", "event_id")


def filter_by_kind(events: DataFrame, kind: str) -> DataFrame:
    """Filter events by ``event_kind``."""
    return events.filter(F.col("event_kind") == kind)


def get_notice_events(events: DataFrame, kind: str) -> DataFrame:
    """Return events of the given kind, copying ``subject`` to ``bcr_id``. The subject must be a notice id."""
    return filter_by_kind(events, kind).withColumn("bcr_id", F.col("subject"))


def get_latest_events(events: DataFrame, key: str, *tiebreakers: str) -> DataFrame:
    """Return the latest event for each key."""
    return first_per_group(
        events, [key], [F.desc(name) for name in (*EVENT_ORDER, *tiebreakers)]
    )


def with_validation_error(
    events: DataFrame, registry: DataFrame, fallback_error: Column
) -> DataFrame:
    """Add a ``fault`` column to the output of :func:`get_notice_events`.

    The value is "unknown notice" if the notice is not in the registry, otherwise ``fallback_error`` (null if valid).
    """
    joined = lookup_join(
        events, registry.select("bcr_id", F.lit(True).alias("known")), ["bcr_id"]
    )
    return joined.withColumn(
        "fault",
        F.when(F.col("known").isNull(), "unknown notice").otherwise(fallback_error),
    )


def build_rejections(events: DataFrame, reason: Column) -> DataFrame:
    """Build deduplicated ``rejected_events`` rows for events with a non-null ``reason``."""
    with_reason = events.select(
        "event_id",
        "event_kind",
        "occurred_at",
        "actor",
        "subject",
        reason.alias("reason"),
    )
    return with_reason.filter(F.col("reason").isNotNull()).distinct()


def filter_new_rejections(store: Store, rejected: DataFrame) -> DataFrame:
    """Return the rejections that are not already stored."""
    return find_new_rows(store.read(REJECTED_EVENTS), rejected, ["event_id"])
