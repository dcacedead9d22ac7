"""Ingest manually submitted notices that do not belong to a bundle."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.text import (
    truncate_text,
    concat_non_null,
    trim_to_null,
    null_if_empty,
    strip,
)
from quaywatch.operators.merges import find_new_rows, align_to_schema
from quaywatch.operators.ranking import first_per_group
from quaywatch.plans.notices.events import (
    EVENT_ORDER,
    filter_by_kind,
    build_rejections,
    filter_new_rejections,
)
from quaywatch.plans.review.assessments import build_default_assessments
from quaywatch.sources.schemas import ASSESSMENTS, REGISTRY, REJECTED_EVENTS
from quaywatch.sources.store import Store

UNBUNDLED = "unbundled"
_SLUG_LENGTH = 30


def get_submitted_notices(events: DataFrame) -> DataFrame:
    """Return one notice per id from its earliest form. The id uses the case id, falling back to a title slug."""
    slug = F.lower(
        F.translate(truncate_text(strip("form.title"), _SLUG_LENGTH), " ", "_")
    )
    forms = (
        filter_by_kind(events, "add_unbundled")
        .filter(trim_to_null("form.title").isNotNull())
        .withColumn(
            "bcr_id",
            concat_non_null(
                f"{UNBUNDLED}/", F.coalesce(trim_to_null("form.case_id"), slug)
            ),
        )
    )
    return first_per_group(forms, ["bcr_id"], EVENT_ORDER).select(
        "bcr_id",
        F.lit(UNBUNDLED).alias("bundle_id"),
        F.lit(True).alias("unbundled"),
        F.lit("Unbundled").alias("bundle_status"),
        "form.category",
        "form.title",
        F.col("form.notes").alias("description"),
        F.col("form.impact").alias("impact_default"),
        "form.ge",
        null_if_empty("form.docs_url").alias("docs_url"),
        F.col("occurred_at").alias("fetched_at"),
    )


def get_rejected_forms(events: DataFrame) -> DataFrame:
    """Return rejections for forms with a missing or blank title."""
    return build_rejections(
        filter_by_kind(events, "add_unbundled"),
        F.when(trim_to_null("form.title").isNull(), "form has no title"),
    )


def append_submitted_notices(
    store: Store, events: DataFrame, now: datetime, user: str
) -> None:
    """Append submitted notices, their default assessments and rejected forms, skipping rows already stored."""
    registry = store.read(REGISTRY)
    submitted = get_submitted_notices(events)
    store.write_all(
        append={
            REGISTRY: align_to_schema(
                registry, find_new_rows(registry, submitted, ["bcr_id"])
            ),
            ASSESSMENTS: build_default_assessments(
                submitted, store.read(ASSESSMENTS), now, user
            ),
            REJECTED_EVENTS: filter_new_rejections(store, get_rejected_forms(events)),
        }
    )
