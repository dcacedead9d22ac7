"""Create assessments and merge edits into them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.dates import timestamp_ntz_lit
from quaywatch.operators.merges import (
    find_new_rows,
    align_to_schema,
    assign_surrogate_ids,
)
from quaywatch.plans.notices.events import (
    get_notice_events,
    get_latest_events,
    build_rejections,
    filter_new_rejections,
    with_validation_error,
)
from quaywatch.sources.schemas import ASSESSMENTS, REGISTRY, REJECTED_EVENTS
from quaywatch.sources.store import Store

NOT_STARTED = "Not Started"
ACTION_REQUIRED = "Action Required"
CONFIRMED_SAFE = "Confirmed Safe"

# Columns copied verbatim from an edit, and columns that an edit never overwrites on an existing assessment.
_EDITABLE_COLUMNS = (
    "nonprod_status",
    "prod_status",
    "owner_name",
    "notes",
    "sign_off_date",
    "case_id",
)
_PRESERVED_COLUMNS = ("assessment_id", "bundle_id", "coe_brief")

# Column holding the id of the edit event that last updated an assessment.
EDIT_EVENT_COLUMN = "edit_event_id"


def build_default_assessments(
    notices: DataFrame, assessments: DataFrame, now: datetime, user: str
) -> DataFrame:
    """Build a default assessment for each notice that does not have one."""
    defaults = {
        "nonprod_status": F.lit(NOT_STARTED),
        "prod_status": F.lit(NOT_STARTED),
        "risk_accepted": F.lit(False),
        "last_updated_by": F.lit(user),
        "last_updated_at": timestamp_ntz_lit(now),
    }
    new_assessments = find_new_rows(
        assessments, notices.select("bcr_id", "bundle_id"), ["bcr_id"]
    ).withColumns(defaults)
    return align_to_schema(
        assessments,
        assign_surrogate_ids(new_assessments, assessments, "assessment_id", "bcr_id"),
    )


def get_latest_edits(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the latest edit for each registered notice, mapped to assessment columns.

    ``impact_override`` is null when the edited impact equals the notice's default.
    """
    edits = get_notice_events(events, "edit").filter(F.col("edit").isNotNull())
    return (
        get_latest_events(edits, "bcr_id")
        .join(registry, "bcr_id")
        .select(
            "bcr_id",
            "bundle_id",
            *(f"edit.{name}" for name in _EDITABLE_COLUMNS),
            F.nullif("edit.effective_impact", "impact_default").alias(
                "impact_override"
            ),
            F.col("edit.risk_accepted").eqNullSafe(True).alias("risk_accepted"),
            F.col("actor").alias("last_updated_by"),
            F.col("occurred_at").alias("last_updated_at"),
            F.col("event_id").alias(EDIT_EVENT_COLUMN),
        )
    )


def get_rejected_edits(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Return rejections for edits that are empty or reference an unknown notice."""
    edits = with_validation_error(
        get_notice_events(events, "edit"),
        registry,
        F.when(F.col("edit").isNull(), "edit is empty"),
    )
    return build_rejections(edits, F.col("fault"))


def build_assessment_upserts(assessments: DataFrame, edits: DataFrame) -> DataFrame:
    """Build assessment upserts from the output of :func:`get_latest_edits`. New assessments get an unused surrogate id.

    Rows already updated by the same or a later edit are skipped, so edits can be applied in any batches and any order.
    """
    if EDIT_EVENT_COLUMN not in assessments.columns:
        assessments = assessments.withColumn(
            EDIT_EVENT_COLUMN, F.lit(None).cast("bigint")
        )
    edit_order = F.struct("last_updated_at", EDIT_EVENT_COLUMN)
    stored = assessments.select(
        "bcr_id",
        F.struct(*_PRESERVED_COLUMNS, edit_order.alias("order")).alias("stored"),
    )
    incoming = align_to_schema(
        assessments, assign_surrogate_ids(edits, assessments, "assessment_id", "bcr_id")
    )
    preserved_values = {
        name: F.when(F.isnull("stored"), F.col(name)).otherwise(F.col(f"stored.{name}"))
        for name in _PRESERVED_COLUMNS
    }
    return (
        incoming.join(stored, "bcr_id", "left")
        .filter(
            F.isnull(f"stored.order.{EDIT_EVENT_COLUMN}")
            | (edit_order > F.col("stored.order"))
        )
        .withColumns(preserved_values)
        .select(*assessments.columns)
    )


def apply_edits(store: Store, events: DataFrame) -> None:
    """Upsert edit events into the stored assessments and append invalid edits to ``rejected_events``."""
    registry = store.read(REGISTRY)
    store.write_all(
        upsert={
            ASSESSMENTS: build_assessment_upserts(
                store.read(ASSESSMENTS), get_latest_edits(events, registry)
            )
        },
        append={
            REJECTED_EVENTS: filter_new_rejections(
                store, get_rejected_edits(events, registry)
            )
        },
    )
