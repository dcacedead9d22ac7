"""Notices joined with their assessments, and the filtered views used for review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.text import default_if_empty, has_match, map_literals
from quaywatch.operators.joins import lookup_join
from quaywatch.operators.ranking import add_row_number
from quaywatch.plans.notices.bundles import is_bundled
from quaywatch.plans.review.assessments import (
    ACTION_REQUIRED,
    CONFIRMED_SAFE,
    NOT_STARTED,
)

# Review priority, most urgent first. Unknown statuses rank as 'Not Started', unknown impacts as 'Low'.
STATUS_RANKS = {
    ACTION_REQUIRED: 0,
    NOT_STARTED: 1,
    "In Review": 2,
    "Tested": 3,
    CONFIRMED_SAFE: 4,
    "N/A": 5,
}
IMPACT_RANKS = {"High": 0, "Medium": 1, "Low": 2, "TBD": 3}

# Tie-breaker columns for sorting notices within a bundle.
NOTICE_ORDER = ("impact_default", "category", "bcr_id")

# The columns of the assessment sheet, in order.
SHEET_COLUMNS = (
    "bcr_id",
    "bundle_id",
    "category",
    "title",
    "effective_impact",
    "nonprod_status",
    "prod_status",
    "owner_name",
    "notes",
    "sign_off_date",
    "case_id",
    "risk_accepted",
)

_NO_VALUE = "\N{EM DASH}"


def join_assessments(registry: DataFrame, assessments: DataFrame) -> DataFrame:
    """Left-join notices to assessments and fill in defaults. ``assessment_id`` is null for unassessed notices."""
    return registry.join(assessments.drop("bundle_id"), "bcr_id", "left").select(
        *registry.columns,
        F.coalesce("impact_override", "impact_default").alias("effective_impact"),
        *(
            F.coalesce(status_col, F.lit(NOT_STARTED)).alias(status_col)
            for status_col in ("nonprod_status", "prod_status")
        ),
        "owner_name",
        "notes",
        "sign_off_date",
        "case_id",
        F.coalesce("risk_accepted", F.lit(False)).alias("risk_accepted"),
        "impact_override",
        "last_updated_by",
        "last_updated_at",
        "assessment_id",
        "coe_brief",
    )


def _apply_filters(notices: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each ``column=value`` pair, skipping values that are None."""
    for col_name, value in filters.items():
        if value is not None:
            notices = notices.filter(F.col(col_name) == value)
    return notices


def build_assessment_sheet(
    notices: DataFrame,
    bundle_id: str | None = None,
    status: str | None = None,
    include_unbundled: bool = True,
) -> DataFrame:
    """Build the sheet from :func:`join_assessments` output, optionally filtered by bundle and non-production status."""
    filtered = _apply_filters(notices, bundle_id=bundle_id, nonprod_status=status)
    return (filtered if include_unbundled else filtered.filter(is_bundled())).select(
        *SHEET_COLUMNS
    )


def build_unbundled_view(notices: DataFrame) -> DataFrame:
    """Return unbundled notices for display, replacing empty values with defaults."""
    return notices.filter("unbundled").select(
        "bcr_id",
        default_if_empty("title", F.col("bcr_id")).alias("label"),
        default_if_empty("category", _NO_VALUE).alias("category"),
        default_if_empty("ge", _NO_VALUE).alias("ge"),
        default_if_empty("nonprod_status", NOT_STARTED).alias("nonprod_status"),
    )


def build_worklist(
    notices: DataFrame,
    search: str | None = None,
    bundle_id: str | None = None,
    category: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Rank each bundle's matching notices by priority, adding category boundary flags and per-bundle counts.

    ``search`` is a case-insensitive regular expression matched against the title.
    """
    matches = _apply_filters(
        notices.filter(is_bundled()),
        bundle_id=bundle_id,
        category=category,
        nonprod_status=status,
    )
    if search:
        matches = matches.filter(has_match("title", f"(?i){search}"))
    ranked = matches.select(
        "bundle_id",
        "nonprod_status",
        "effective_impact",
        *NOTICE_ORDER,
        default_if_empty("category", "Other").alias("category_label"),
        map_literals(
            F.col("nonprod_status"), STATUS_RANKS, STATUS_RANKS[NOT_STARTED]
        ).alias("status_rank"),
        map_literals(
            F.col("effective_impact"), IMPACT_RANKS, IMPACT_RANKS["Low"]
        ).alias("impact_rank"),
    )
    order_by = [
        F.asc_nulls_last(col_name)
        for col_name in ("status_rank", "impact_rank", *NOTICE_ORDER)
    ]
    numbered = add_row_number(ranked, ["bundle_id"], order_by, "list_no")
    # Emulate lag with a self-join on the row number to avoid a window over the whole bundle.
    previous_labels = numbered.select(
        "bundle_id",
        (F.col("list_no") + 1).alias("list_no"),
        F.col("category_label").alias("label_above"),
    )
    bundle_counts = matches.groupBy("bundle_id").agg(
        F.count("*").alias("listed"),
        F.count_if(F.col("nonprod_status") == ACTION_REQUIRED).alias("action_required"),
        F.count_if(F.col("nonprod_status") == NOT_STARTED).alias("not_started"),
    )
    worklist = numbered.join(previous_labels, ["bundle_id", "list_no"], "left").select(
        "bcr_id",
        "bundle_id",
        "list_no",
        "nonprod_status",
        "effective_impact",
        "category_label",
        (~F.col("category_label").eqNullSafe(F.col("label_above"))).alias(
            "starts_category"
        ),
    )
    return lookup_join(worklist, bundle_counts, ["bundle_id"])
