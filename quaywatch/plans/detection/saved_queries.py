"""Lookback rewriting, versioning and approval of each notice's saved detection query."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.text import (
    Text,
    count_matches,
    concat_non_null,
    trim_to_null,
    replace_matches,
)
from quaywatch.operators.joins import lookup_join
from quaywatch.operators.merges import find_new_rows, assign_surrogate_ids
from quaywatch.plans.notices.events import (
    EVENT_ORDER,
    get_notice_events,
    build_rejections,
    filter_new_rejections,
    with_validation_error,
)
from quaywatch.sources.schemas import (
    APPLIED_EVENTS,
    DETECTION_QUERIES,
    ORIGINAL_QUERIES,
    REGISTRY,
    REJECTED_EVENTS,
)
from quaywatch.sources.store import Store

LOOKBACK_WINDOWS = (1, 7, 30)

# Matches the start of a day-based DATEADD lookback, regardless of whitespace and quoting.
_LOOKBACK_PATTERN = r"""(?i)DATEADD\s*\(\s*['"]?day['"]?\s*,\s*-\d+\s*,"""


def replace_lookback(sql: Text, days: Column | int) -> Column:
    """Set every day-based lookback in the SQL to ``days``."""
    return replace_matches(
        sql, _LOOKBACK_PATTERN, concat_non_null("DATEADD('day', -", F.lit(days), ",")
    )


def build_runnable_queries(
    queries: DataFrame, windows: Sequence[int] = LOOKBACK_WINDOWS
) -> DataFrame:
    """Build ``run_sql`` for each non-blank saved query and window, along with the number of lookbacks rewritten."""
    return (
        queries.filter(trim_to_null("detection_sql").isNotNull())
        .withColumn("rewritten", count_matches("detection_sql", _LOOKBACK_PATTERN))
        .withColumn("window_days", F.explode(F.lit(list(windows))))
        .withColumn("run_sql", replace_lookback("detection_sql", F.col("window_days")))
        .select("bcr_id", "window_days", "run_sql", "rewritten")
    )


def _validate_saves(events: DataFrame, registry: DataFrame) -> DataFrame:
    is_blank = trim_to_null("payload").isNull()
    return with_validation_error(
        get_notice_events(events, "save_query"),
        registry,
        F.when(is_blank, "query is blank"),
    )


def get_rejected_saves(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Return rejection records for save events that fail validation."""
    return build_rejections(_validate_saves(events, registry), F.col("fault"))


def _get_effective_events(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each notice's latest ``save`` and the latest ``approval`` that could have taken effect.

    Only the first of consecutive approvals takes effect, so the relevant one is the first after ``reopened``, the
    latest save followed by any approval. This takes three aggregations regardless of event count, with no event replay.
    """
    sort_key = F.struct(*EVENT_ORDER)
    approvals = get_notice_events(events, "approve_query").filter(
        F.col("bcr_id").isNotNull()
    )
    last_approvals = approvals.groupBy("bcr_id").agg(
        F.max(sort_key).alias("last_approval")
    )
    save_summary = (
        lookup_join(
            _validate_saves(events, registry).filter(F.col("fault").isNull()),
            last_approvals,
            ["bcr_id"],
        )
        .groupBy("bcr_id")
        .agg(
            F.max(
                F.struct(sort_key.alias("place"), "payload", "detection.match_pattern")
            ).alias("save"),
            F.min("occurred_at").alias("first_saved_at"),
            F.max(F.when(sort_key < F.col("last_approval"), sort_key)).alias(
                "reopened"
            ),
        )
    )
    effective_approvals = (
        lookup_join(approvals, save_summary.select("bcr_id", "reopened"), ["bcr_id"])
        .filter(F.col("reopened").isNull() | (sort_key > F.col("reopened")))
        .groupBy("bcr_id")
        .agg(F.min(F.struct(sort_key.alias("place"), "actor")).alias("approval"))
    )
    return save_summary.join(effective_approvals, "bcr_id", "full")


def get_changed_queries(
    queries: DataFrame, events: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the affected queries after applying all save and approval events in order. New queries have a null ID.

    A save replaces the query and revokes its approval; an approval applies only to a query that is pending approval.
    """
    is_existing = F.col("detection_id").isNotNull()
    has_save = F.col("save").isNotNull()
    was_pending = F.col("reopened").isNotNull() | (
        is_existing & ~F.col("approved").eqNullSafe(True)
    )
    approval_applies = F.col("approval").isNotNull() & was_pending
    is_save_latest = has_save & (
        F.col("approval").isNull() | (F.col("save.place") > F.col("approval.place"))
    )
    save_updates = {
        "detection_sql": F.col("save.payload"),
        "match_pattern": F.col("save.match_pattern"),
        "generated_by": F.lit("assistant"),
        "updated_at": F.col("save.place.occurred_at"),
    }
    updates = {
        **{
            name: F.when(has_save, value).otherwise(F.col(name))
            for name, value in save_updates.items()
        },
        "created_at": F.when(is_existing, F.col("created_at")).otherwise(
            F.col("first_saved_at")
        ),
        "approved": F.when(is_save_latest, False)
        .when(approval_applies, True)
        .otherwise(F.col("approved")),
        "approved_by": F.when(approval_applies, F.col("approval.actor")).otherwise(
            F.col("approved_by")
        ),
    }
    merged = _get_effective_events(events, registry).join(queries, "bcr_id", "left")
    return (
        merged.filter(is_existing | has_save)
        .withColumns(updates)
        .select(*queries.columns)
    )


def _assign_ids(changed_queries: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign each changed query its existing ID, or a new surrogate ID if it has none."""
    with_ids = assign_surrogate_ids(changed_queries, existing, "detection_id", "bcr_id")
    existing_ids = existing.select("bcr_id", F.col("detection_id").alias("stored_id"))
    joined = with_ids.join(existing_ids, "bcr_id", "left")
    return joined.withColumn(
        "detection_id", F.coalesce("stored_id", "detection_id")
    ).select(*existing.columns)


def apply_events(store: Store, events: DataFrame) -> None:
    """Apply unprocessed save and approval events to the store and record rejected saves.

    Events can arrive out of order, and a stale approval must never approve a newer query. The store therefore keeps the
    applied events and a snapshot of each query before its first event, and recomputes a query from these when a new
    event arrives. The result matches a single run, regardless of how events are batched across runs.
    """
    queries, registry, applied_events = map(
        store.read, (DETECTION_QUERIES, REGISTRY, APPLIED_EVENTS)
    )
    saves = (
        _validate_saves(events, registry)
        .filter(F.col("fault").isNull())
        .drop("known", "fault")
    )
    approvals = get_notice_events(events, "approve_query").filter(
        F.col("bcr_id").isNotNull()
    )
    valid_events = (
        saves.unionByName(approvals).select(*applied_events.columns).distinct()
    )

    def get_notice_ids(df: DataFrame) -> DataFrame:
        return df.select(F.col("subject").alias("bcr_id")).distinct()

    with store.transaction():
        new_rows_by_table = {
            APPLIED_EVENTS: find_new_rows(applied_events, valid_events, ["event_id"]),
            REJECTED_EVENTS: filter_new_rejections(
                store, get_rejected_saves(events, registry)
            ),
        }
        affected_ids = get_notice_ids(
            store.write_all(append=new_rows_by_table)[APPLIED_EVENTS]
        )
        first_seen_ids = find_new_rows(
            get_notice_ids(applied_events), affected_ids, ["bcr_id"]
        )
        store.append(
            ORIGINAL_QUERIES, queries.join(first_seen_ids, "bcr_id", "left_semi")
        )
        event_history = lookup_join(
            store.read(APPLIED_EVENTS),
            affected_ids.toDF("subject"),
            ["subject"],
            "left_semi",
        )
        changed_queries = get_changed_queries(
            store.read(ORIGINAL_QUERIES), event_history, registry
        )
        store.upsert(DETECTION_QUERIES, _assign_ids(changed_queries, queries))
